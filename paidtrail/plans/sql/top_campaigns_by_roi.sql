-- Campaigns ranked by return on matched spend.
with mart as ({{last_paid_click}}),
funnel as (
    select cast(visit_date as date) as visit_date, utm_source, utm_medium, utm_campaign,
           count(visitor_id) as visitors_count, count(lead_id) as leads_count,
           count(*) filter (where status_id = 142) as purchases_count,
           cast(sum(amount) as bigint) as revenue
    from mart
    group by cast(visit_date as date), utm_source, utm_medium, utm_campaign
),
spend as (
    select 'vk_ads' as feed, campaign_date, utm_source, utm_medium, utm_campaign,
           cast(sum(daily_spent) as bigint) as total_cost
    from vk_ads group by campaign_date, utm_source, utm_medium, utm_campaign
    union all
    select 'ya_ads' as feed, campaign_date, utm_source, utm_medium, utm_campaign,
           cast(sum(daily_spent) as bigint) as total_cost
    from ya_ads group by campaign_date, utm_source, utm_medium, utm_campaign
),
per as (
    select f.utm_source, f.utm_medium, f.utm_campaign,
           cast(sum(s.total_cost) as bigint) as total_cost,
           cast(coalesce(sum(f.revenue), 0) as bigint) as revenue
    from funnel as f
    join spend as s
      on f.visit_date = s.campaign_date and f.utm_source = s.utm_source
     and f.utm_medium = s.utm_medium and f.utm_campaign = s.utm_campaign
    group by f.utm_source, f.utm_medium, f.utm_campaign
),
scored as (
    select *, case when (total_cost) is null or (total_cost) = 0 or (100 * (revenue - total_cost)) is null then null else cast((sign(100 * (revenue - total_cost)) * sign(total_cost) * ((200 * abs(cast(100 * (revenue - total_cost) as hugeint)) + abs(cast(total_cost as hugeint))) // (2 * abs(cast(total_cost as hugeint))))) / 100.0 as decimal(38, 2)) end as roi
    from per where total_cost > 0
)
select cast(row_number() over (order by roi desc nulls last, utm_source asc nulls last,
                                utm_medium asc nulls last, utm_campaign asc nulls last) as integer) as rank,
       utm_source, utm_medium, utm_campaign, total_cost, revenue, roi
from scored
order by rank
limit 10
