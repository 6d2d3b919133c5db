-- Spend per date and campaign within each feed, stacked.
with spend as (
    select 'vk_ads' as feed, campaign_date, utm_source, utm_medium, utm_campaign,
           cast(sum(daily_spent) as bigint) as total_cost
    from vk_ads group by campaign_date, utm_source, utm_medium, utm_campaign
    union all
    select 'ya_ads' as feed, campaign_date, utm_source, utm_medium, utm_campaign,
           cast(sum(daily_spent) as bigint) as total_cost
    from ya_ads group by campaign_date, utm_source, utm_medium, utm_campaign
)
select utm_source, utm_medium, utm_campaign, campaign_date, total_cost from spend
