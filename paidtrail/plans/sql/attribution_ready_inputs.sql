with all_rows as (
    select 'sessions' as table_name, visit_date::date as day, visitor_id is null as unlinked, to_json(s)::varchar as whole from sessions s
    union all
    select 'leads', created_at::date, visitor_id is null, to_json(l)::varchar from leads l
    union all
    select 'vk_ads', campaign_date, utm_source is null or utm_medium is null or utm_campaign is null, to_json(v)::varchar from vk_ads v
    union all
    select 'ya_ads', campaign_date, utm_source is null or utm_medium is null or utm_campaign is null, to_json(y)::varchar from ya_ads y
)
select table_name, day, count(*) as row_count,
       count(distinct whole) filter (not unlinked) as clean_rows,
       count(*) filter (not unlinked) - count(distinct whole) filter (not unlinked) as repeated_rows,
       count(*) filter (unlinked) as unlinked_rows
from all_rows group by 1, 2
