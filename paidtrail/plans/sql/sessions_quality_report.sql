with per_day as (
    select cast(visit_date as date) as visit_date, count(*) as row_count,
           count(distinct visitor_id) as distinct_visitors,
           count(*) filter (where visitor_id is null) as null_visitor_rows,
           count(*) filter (where medium is null) as null_medium_rows,
           count(*) filter (where medium is not null and medium <> 'organic') as paid_rows
    from sessions group by 1
), distinct_per_day as (
    select cast(visit_date as date) as visit_date, count(*) as distinct_rows
    from (select distinct * from sessions) group by 1
)
select p.visit_date, p.row_count, p.distinct_visitors, p.null_visitor_rows, p.null_medium_rows, p.paid_rows,
       p.row_count - d.distinct_rows as repeated_rows
from per_day as p join distinct_per_day as d using (visit_date)
