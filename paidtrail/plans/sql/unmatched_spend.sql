with mart as ({{last_paid_click}}),
spend as (
    select 'vk_ads' as feed, campaign_date, utm_source, utm_medium, utm_campaign,
           cast(sum(daily_spent) as bigint) as total_cost
    from vk_ads group by campaign_date, utm_source, utm_medium, utm_campaign
    union all
    select 'ya_ads' as feed, campaign_date, utm_source, utm_medium, utm_campaign,
           cast(sum(daily_spent) as bigint) as total_cost
    from ya_ads group by campaign_date, utm_source, utm_medium, utm_campaign
)
select s.feed, s.campaign_date, s.utm_source, s.utm_medium, s.utm_campaign, s.total_cost
from spend as s
where not exists (
    select 1 from mart as m
    where cast(m.visit_date as date) = s.campaign_date and m.utm_source = s.utm_source
      and m.utm_medium = s.utm_medium and m.utm_campaign = s.utm_campaign
)
