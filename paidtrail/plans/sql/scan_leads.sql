select visitor_id, lead_id, created_at, amount, closing_reason, status_id from leads
