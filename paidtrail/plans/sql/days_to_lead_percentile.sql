with mart as ({{last_paid_click}})
select utm_source, utm_medium, cast(quantile_disc(date_sub('day', visit_date, created_at), 0.9) as double) as days_to_lead
from mart group by utm_source, utm_medium
order by days_to_lead desc nulls last
