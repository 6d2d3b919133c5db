with spend as (
    select 'cost' as metric, utm_source, utm_medium, utm_campaign, campaign_date as day, coalesce(daily_spent, 0) as value
    from (select distinct * from vk_ads)
    union all
    select 'cost', utm_source, utm_medium, utm_campaign, campaign_date, coalesce(daily_spent, 0) from (select distinct * from ya_ads)
), measured as (
    from spend
    union all
    select 'visits', source, medium, campaign, visit_date::date, 1 from (select distinct * from sessions)
), days as (
    select utm_source, utm_medium, utm_campaign, unnest(generate_series(min(day), max(day), interval 1 day))::date as day
    from spend where utm_source is not null and utm_medium is not null and utm_campaign is not null group by 1, 2, 3
), daily as (
    select d.*, metric, coalesce(sum(value), 0)::bigint as value
    from days d cross join (select unnest(['cost', 'visits']) as metric)
    left join measured using (utm_source, utm_medium, utm_campaign, day, metric) group by all
), usual as (
    select now.day, now.utm_source, now.utm_medium, now.utm_campaign, now.metric, now.value,
           median(old.value) as usual_value, list(old.value) as history
    from daily now join daily old using (utm_source, utm_medium, utm_campaign, metric)
    where old.day < now.day and old.day >= now.day - 28 group by all having count(*) = 28
)
select day as alert_date, utm_source, utm_medium, utm_campaign, metric, value, usual_value, deviation as usual_deviation
from (select *, list_median(list_transform(history, lambda v: abs(v - usual_value))) as deviation from usual)
where abs(value - usual_value) > 4 * greatest(deviation, 1)
