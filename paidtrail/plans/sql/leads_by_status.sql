select status_id, closing_reason, count(*) as leads_count, cast(sum(amount) as bigint) as total_amount
from (select distinct lead_id, status_id, closing_reason, amount from leads)
group by status_id, closing_reason
