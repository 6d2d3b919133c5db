-- One row per feed, ad and date; copies of a key are equal rows.
select distinct 'vk_ads' as feed, ad_id, campaign_id, utm_source, utm_medium, utm_campaign, campaign_date, daily_spent
from vk_ads
union all
select distinct 'ya_ads' as feed, ad_id, campaign_id, utm_source, utm_medium, utm_campaign, campaign_date, daily_spent
from ya_ads
