-- After every batch the stored mart equals the mart over all rows delivered.
{{last_paid_click}}
