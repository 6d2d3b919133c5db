select visitor_id, visit_date, source, medium, campaign from sessions
