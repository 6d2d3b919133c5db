-- Visitors and later leads per landing page.
with v as (
    select landing_page, visitor_id, visit_date, medium from sessions
), l as (
    select distinct lead_id, visitor_id, created_at from leads where visitor_id is not null
), after as (
    select distinct v.landing_page, v.visitor_id, l.lead_id
    from v join l on l.visitor_id = v.visitor_id and l.created_at >= v.visit_date
), visitors as (
    select landing_page, count(distinct visitor_id) as count_visitors,
           count(distinct case when medium is not null and medium <> 'organic' then visitor_id end) as paid_visitors
    from v group by landing_page
), leads_after as (
    select landing_page, count(distinct visitor_id) as visitors_with_lead, count(distinct lead_id) as leads_after
    from after group by landing_page
)
select vs.landing_page, vs.count_visitors, vs.paid_visitors,
       coalesce(la.visitors_with_lead, 0) as visitors_with_lead, coalesce(la.leads_after, 0) as leads_after
from visitors as vs left join leads_after as la on vs.landing_page is not distinct from la.landing_page
