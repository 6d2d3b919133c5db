-- Distinct paid visit rows of the visitor at or before each lead's creation.
with lead_rows as (
    select distinct lead_id, visitor_id, created_at from leads where visitor_id is not null
), touches as (
    select distinct * from sessions where medium is not null and medium <> 'organic'
)
select l.lead_id, l.visitor_id, l.created_at,
       count(t.visit_date) as paid_touches, min(t.visit_date) as first_touch, max(t.visit_date) as last_touch,
       count(distinct t.source) as touched_sources
from lead_rows as l
left join touches as t on t.visitor_id = l.visitor_id and t.visit_date <= l.created_at
group by l.lead_id, l.visitor_id, l.created_at
