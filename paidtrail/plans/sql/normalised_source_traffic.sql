-- Traffic per source and campaign with tags trimmed and lower-cased.
select lower(trim(source)) as source_key, lower(trim(campaign)) as campaign_key,
       count(distinct source) as source_variants, count(distinct campaign) as campaign_variants,
       count(*) as visits, count(distinct visitor_id) as count_visitors,
       count(*) filter (where medium is not null and medium <> 'organic') as paid_visits
from sessions
group by 1, 2
