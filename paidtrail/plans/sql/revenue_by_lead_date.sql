with mart as ({{last_paid_click}})
select cast(created_at as date) as lead_date, utm_source, utm_medium, utm_campaign, count(*) as leads_count,
       count(*) filter (where status_id = 142) as purchases_count, cast(sum(amount) as bigint) as revenue
from mart where lead_id is not null group by 1, 2, 3, 4
