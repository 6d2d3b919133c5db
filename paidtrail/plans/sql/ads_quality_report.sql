select 'vk_ads' as feed, count(*) as row_count,
           count(*) - (select count(*) from (select distinct * from vk_ads)) as repeated_rows,
           count(*) filter (where daily_spent is null) as null_spend_rows,
           count(*) filter (where daily_spent = 0) as zero_spend_rows,
           count(*) filter (where daily_spent < 0) as negative_spend_rows,
           cast(sum(daily_spent) as bigint) as total_spend,
           min(campaign_date) as first_date, max(campaign_date) as last_date,
           count(*) filter (where utm_source is null or utm_source <> 'vk') as foreign_source_rows
    from vk_ads
union all
select 'ya_ads' as feed, count(*) as row_count,
           count(*) - (select count(*) from (select distinct * from ya_ads)) as repeated_rows,
           count(*) filter (where daily_spent is null) as null_spend_rows,
           count(*) filter (where daily_spent = 0) as zero_spend_rows,
           count(*) filter (where daily_spent < 0) as negative_spend_rows,
           cast(sum(daily_spent) as bigint) as total_spend,
           min(campaign_date) as first_date, max(campaign_date) as last_date,
           count(*) filter (where utm_source is null or utm_source <> 'yandex') as foreign_source_rows
    from ya_ads
