with vk as (
    select campaign_date, utm_source, utm_medium, utm_campaign, cast(sum(daily_spent) as bigint) as vk_cost
    from vk_ads
    where campaign_date is not null and utm_source is not null and utm_medium is not null and utm_campaign is not null
    group by 1, 2, 3, 4
), ya as (
    select campaign_date, utm_source, utm_medium, utm_campaign, cast(sum(daily_spent) as bigint) as ya_cost
    from ya_ads
    where campaign_date is not null and utm_source is not null and utm_medium is not null and utm_campaign is not null
    group by 1, 2, 3, 4
)
select vk.campaign_date, vk.utm_source, vk.utm_medium, vk.utm_campaign, vk.vk_cost, ya.ya_cost
from vk join ya using (campaign_date, utm_source, utm_medium, utm_campaign)
