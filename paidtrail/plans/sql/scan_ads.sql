select 'vk_ads' as feed, campaign_date, utm_source, utm_medium, utm_campaign, daily_spent from vk_ads
union all
select 'ya_ads' as feed, campaign_date, utm_source, utm_medium, utm_campaign, daily_spent from ya_ads
