select strftime(created_at, '%d') as created_date, count(distinct lead_id) as leads_count
from leads group by 1
