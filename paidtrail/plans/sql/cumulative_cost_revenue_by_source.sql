with mart as ({{last_paid_click}}),
spend as (
    select utm_source, campaign_date as date, sum(daily_spent) as cost
    from (select utm_source, campaign_date, daily_spent from vk_ads
          union all select utm_source, campaign_date, daily_spent from ya_ads)
    group by 1, 2
),
clicks as (
    select utm_source, cast(visit_date as date) as date, sum(amount) as revenue, count(lead_id) as leads
    from mart group by 1, 2
),
k as (select utm_source, date from spend union select utm_source, date from clicks),
daily as (
    select k.utm_source, k.date, cast(coalesce(s.cost, 0) as bigint) as day_cost,
           cast(coalesce(c.revenue, 0) as bigint) as day_revenue, coalesce(c.leads, 0) as day_leads
    from k
    left join spend as s on k.utm_source is not distinct from s.utm_source and k.date = s.date
    left join clicks as c on k.utm_source is not distinct from c.utm_source and k.date = c.date
)
select utm_source, date, day_cost, day_revenue,
       cast(sum(day_cost) over (partition by utm_source order by date rows between unbounded preceding and current row) as bigint) as cum_cost,
       cast(sum(day_revenue) over (partition by utm_source order by date rows between unbounded preceding and current row) as bigint) as cum_revenue
from daily
