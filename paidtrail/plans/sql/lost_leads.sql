with mart as ({{last_paid_click}}),
lead_rows as (
    select distinct lead_id, visitor_id, created_at, amount, status_id from leads where visitor_id is not null
), followed as (
    select * from lead_rows as l
    where exists (select 1 from sessions as s
                  where s.visitor_id = l.visitor_id and s.medium is not null and s.medium <> 'organic'
                    and s.visit_date <= l.created_at)
)
select f.lead_id, f.visitor_id, f.created_at, f.amount, f.status_id, m.visit_date as mart_visit_date,
       case when f.created_at < m.visit_date then 'later_click' else 'other_lead' end as lost_reason
from followed as f join mart as m on m.visitor_id = f.visitor_id
where m.lead_id is null or m.lead_id <> f.lead_id
