with per_feed as (
    select rpad(dayname(campaign_date), 9, ' ') as day_of_week, isodow(campaign_date) as dow, utm_source, utm_medium,
           cast(sum(daily_spent) as bigint) as total_cost
    from vk_ads group by 1, 2, 3, 4
    union all
    select rpad(dayname(campaign_date), 9, ' ') as day_of_week, isodow(campaign_date) as dow, utm_source, utm_medium,
           cast(sum(daily_spent) as bigint) as total_cost
    from ya_ads group by 1, 2, 3, 4
), collapsed as (
    select distinct day_of_week, dow, total_cost, utm_source, utm_medium from per_feed
)
select day_of_week, total_cost, utm_source, utm_medium from collapsed order by dow
