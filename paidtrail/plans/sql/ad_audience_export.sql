with visitors as (
    select visitor_id from sessions where visitor_id is not null
    union
    select visitor_id from leads where visitor_id is not null
), paid as (
    select visitor_id, source, row_number() over (partition by visitor_id order by visit_date desc, source) as n
    from sessions where medium <> 'organic'
), last_visits as (select visitor_id, max(visit_date) as last_visit from sessions group by 1)
select v.visitor_id,
       case when exists (from leads l where l.visitor_id = v.visitor_id and status_id = 142) then 'buyer'
            when exists (from leads l where l.visitor_id = v.visitor_id and status_id not in (142, 143)) then 'open_lead'
            when exists (from leads l where l.visitor_id = v.visitor_id) then 'lost_lead'
            when last_visit > (select max(visit_date) from sessions) - interval 720 hours then 'recent'
            else 'past' end as audience,
       p.source as utm_source, last_visit
from visitors v
left join paid p on p.visitor_id = v.visitor_id and n = 1
left join last_visits s on s.visitor_id = v.visitor_id
