with mart as ({{last_paid_click}})
select utm_source, utm_medium, cast(date_sub('day', visit_date, created_at) as bigint) as lag_days, count(*) as leads_count
from mart where lead_id is not null group by 1, 2, 3
