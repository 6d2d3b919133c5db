select * from (
    select utm_source, utm_medium, strftime(campaign_date, '%d') as campaign_date, cast(sum(daily_spent) as bigint) as total_cost from vk_ads group by utm_source, utm_medium, strftime(campaign_date, '%d')
    union all
    select utm_source, utm_medium, strftime(campaign_date, '%d') as campaign_date, cast(sum(daily_spent) as bigint) as total_cost from ya_ads group by utm_source, utm_medium, strftime(campaign_date, '%d')
) order by campaign_date asc nulls last
