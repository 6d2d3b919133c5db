-- The streamed count per date equals the batch count.
{{visitors_by_date}}
