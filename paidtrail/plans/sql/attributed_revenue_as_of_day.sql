-- The mart rebuilt from the rows known by the end of every date, summed per source.
with days as (
    select cast(d as date) as as_of_date
    from range((select cast(min(visit_date) as date) from sessions),
               (select cast(max(visit_date) as date) from sessions) + interval 1 day, interval 1 day) as t(d)
), ranked as (
    select d.as_of_date, s.visitor_id, s.source as utm_source, l.lead_id, l.amount,
           row_number() over (partition by d.as_of_date, s.visitor_id
                              order by s.visit_date desc, s.source asc nulls last, s.medium asc nulls last,
                                       s.campaign asc nulls last, l.created_at asc nulls last,
                                       l.lead_id asc nulls last, l.amount asc nulls last,
                                       l.status_id asc nulls last, l.closing_reason asc nulls last) as rn
    from days as d
    join sessions as s
      on s.visit_date < d.as_of_date + interval 1 day and s.medium is not null and s.medium <> 'organic'
    left join leads as l
      on l.visitor_id = s.visitor_id and s.visit_date <= l.created_at
     and l.created_at < d.as_of_date + interval 1 day
)
select as_of_date, utm_source, count(visitor_id) as visitors_count, count(lead_id) as leads_count,
       cast(sum(amount) as bigint) as revenue
from ranked where rn = 1
group by 1, 2
