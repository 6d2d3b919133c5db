-- After all input the stream's mart equals the mart over both tables.
{{last_paid_click}}
