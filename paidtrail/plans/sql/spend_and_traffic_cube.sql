with rows as (
    select visit_date::date as day, source as s, medium as m, campaign as c, visitor_id, 1 as visit, null as cost
    from (select distinct * from sessions)
    union all
    select campaign_date, utm_source, utm_medium, utm_campaign, null, 0, daily_spent from vk_ads
    union all
    select campaign_date, utm_source, utm_medium, utm_campaign, null, 0, daily_spent from ya_ads
), times as (select unnest(['all', 'month', 'week', 'day']) as time_level),
channels as (select unnest(['all', 'source', 'medium', 'campaign']) as channel_level, unnest([0, 1, 2, 3]) as depth)
select time_level,
       case time_level when 'month' then date_trunc('month', day)::date when 'week' then date_trunc('week', day)::date
                       when 'day' then day end as period_start,
       channel_level, case when depth > 0 then s end as utm_source, case when depth > 1 then m end as utm_medium,
       case when depth > 2 then c end as utm_campaign,
       sum(visit)::bigint as visits, count(distinct visitor_id) as visitors, sum(cost)::bigint as total_cost
from rows, times, channels
group by all
