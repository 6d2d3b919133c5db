-- Spend per feed, date and campaign after all input.
select 'vk_ads' as feed, utm_source, utm_medium, utm_campaign, campaign_date,
       cast(sum(daily_spent) as bigint) as total_cost
from vk_ads group by campaign_date, utm_source, utm_medium, utm_campaign
union all
select 'ya_ads' as feed, utm_source, utm_medium, utm_campaign, campaign_date,
       cast(sum(daily_spent) as bigint) as total_cost
from ya_ads group by campaign_date, utm_source, utm_medium, utm_campaign
