-- Weekly cohorts of first visits and how many became leads within 7 and 30 days.
with firsts as (
    select visitor_id, min(visit_date) as first_visit from sessions where visitor_id is not null group by 1
), flags as (
    select f.visitor_id, f.first_visit,
           bool_or(l.created_at >= f.first_visit and l.created_at < f.first_visit + interval 7 days) as in7,
           bool_or(l.created_at >= f.first_visit and l.created_at < f.first_visit + interval 30 days) as in30
    from firsts as f left join leads as l on l.visitor_id = f.visitor_id
    group by 1, 2
), cohorts as (
    select cast(date_trunc('week', first_visit) as date) as cohort_week, count(*) as visitors,
           count(*) filter (where in7) as leads_7d, count(*) filter (where in30) as leads_30d
    from flags group by 1
)
select cohort_week, visitors, leads_7d, leads_30d,
       case when (visitors) is null or (visitors) = 0 or (100 * leads_7d) is null then null else cast((sign(100 * leads_7d) * sign(visitors) * ((200 * abs(cast(100 * leads_7d as hugeint)) + abs(cast(visitors as hugeint))) // (2 * abs(cast(visitors as hugeint))))) / 100.0 as decimal(38, 2)) end as rate_7d,
       case when (visitors) is null or (visitors) = 0 or (100 * leads_30d) is null then null else cast((sign(100 * leads_30d) * sign(visitors) * ((200 * abs(cast(100 * leads_30d as hugeint)) + abs(cast(visitors as hugeint))) // (2 * abs(cast(visitors as hugeint))))) / 100.0 as decimal(38, 2)) end as rate_30d
from cohorts
