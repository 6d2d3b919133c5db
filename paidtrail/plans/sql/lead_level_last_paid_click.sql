with lead_rows as (
    select distinct lead_id, visitor_id, created_at, amount, status_id from leads
), ranked as (
    select l.lead_id, l.visitor_id, l.created_at, l.amount, l.status_id,
           s.visit_date, s.source as utm_source, s.medium as utm_medium, s.campaign as utm_campaign,
           row_number() over (partition by l.lead_id order by s.visit_date desc nulls last,
                              s.source asc nulls last, s.medium asc nulls last, s.campaign asc nulls last) as rn
    from lead_rows as l
    left join sessions as s
      on s.visitor_id = l.visitor_id and s.visit_date <= l.created_at
     and s.medium is not null and s.medium <> 'organic'
)
select lead_id, visitor_id, created_at, amount, status_id, visit_date, utm_source, utm_medium, utm_campaign
from ranked where rn = 1
