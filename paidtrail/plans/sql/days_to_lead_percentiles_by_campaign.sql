with mart as ({{last_paid_click}})
select utm_source, utm_medium, utm_campaign, count(lead_id) as leads_count,
       cast(quantile_disc(date_sub('day', visit_date, created_at), 0.5) as bigint) as p50,
       cast(quantile_disc(date_sub('day', visit_date, created_at), 0.75) as bigint) as p75,
       cast(quantile_disc(date_sub('day', visit_date, created_at), 0.9) as bigint) as p90
from mart group by 1, 2, 3
