with ads as (
    select 'vk_ads' as feed, * from vk_ads union all select 'ya_ads', * from ya_ads
), periods as (
    select *, 'day' as period, campaign_date as period_start from ads
    union all
    select *, 'week', date_trunc('week', campaign_date)::date from ads
)
select feed, campaign_id, ad_id, utm_content, period, period_start, sum(daily_spent)::bigint as total_cost
from periods group by all
