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
pairs as (
    select f.*, s.total_cost
    from funnel as f
    join spend as s
      on f.visit_date = s.campaign_date and f.utm_source = s.utm_source
     and f.utm_medium = s.utm_medium and f.utm_campaign = s.utm_campaign
)
select visit_date, utm_source, cast(sum(total_cost) as bigint) as total_cost, cast(sum(visitors_count) as bigint) as visitors, cast(sum(leads_count) as bigint) as leads, cast(sum(purchases_count) as bigint) as purchases, cast(sum(revenue) as bigint) as revenue, 
       case when (sum(visitors_count)) is null or (sum(visitors_count)) = 0 or (sum(total_cost)) is null then null else cast((sign(sum(total_cost)) * sign(sum(visitors_count)) * ((200 * abs(cast(sum(total_cost) as hugeint)) + abs(cast(sum(visitors_count) as hugeint))) // (2 * abs(cast(sum(visitors_count) as hugeint))))) / 100.0 as decimal(38, 2)) end as cpu,
       case when (sum(leads_count)) is null or (sum(leads_count)) = 0 or (sum(total_cost)) is null then null else cast((sign(sum(total_cost)) * sign(sum(leads_count)) * ((200 * abs(cast(sum(total_cost) as hugeint)) + abs(cast(sum(leads_count) as hugeint))) // (2 * abs(cast(sum(leads_count) as hugeint))))) / 100.0 as decimal(38, 2)) end as cpl,
       case when (sum(purchases_count)) is null or (sum(purchases_count)) = 0 or (sum(total_cost)) is null then null else cast((sign(sum(total_cost)) * sign(sum(purchases_count)) * ((200 * abs(cast(sum(total_cost) as hugeint)) + abs(cast(sum(purchases_count) as hugeint))) // (2 * abs(cast(sum(purchases_count) as hugeint))))) / 100.0 as decimal(38, 2)) end as cppu,
       case when (sum(total_cost)) is null or (sum(total_cost)) = 0 or (100 * (sum(revenue) - sum(total_cost))) is null then null else cast((sign(100 * (sum(revenue) - sum(total_cost))) * sign(sum(total_cost)) * ((200 * abs(cast(100 * (sum(revenue) - sum(total_cost)) as hugeint)) + abs(cast(sum(total_cost) as hugeint))) // (2 * abs(cast(sum(total_cost) as hugeint))))) / 100.0 as decimal(38, 2)) end as roi
from pairs
group by visit_date, utm_source
