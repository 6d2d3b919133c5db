-- Ten attributed visitors with the largest lead amount.
with mart as ({{last_paid_click}})
select visitor_id, visit_date, utm_source, utm_medium, utm_campaign, lead_id, created_at, amount, closing_reason, status_id
from mart
order by amount desc nulls last, visit_date asc nulls last, utm_source asc nulls last,
         utm_medium asc nulls last, utm_campaign asc nulls last, visitor_id asc nulls last
limit 10
