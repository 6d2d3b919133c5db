-- Campaign-days with matching spend rows.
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
)
select f.visit_date, f.visitors_count, f.utm_source, f.utm_medium, f.utm_campaign, s.total_cost,
       f.leads_count, f.purchases_count, f.revenue
from funnel as f
left join spend as s
  on f.visit_date = s.campaign_date and f.utm_source = s.utm_source
 and f.utm_medium = s.utm_medium and f.utm_campaign = s.utm_campaign
