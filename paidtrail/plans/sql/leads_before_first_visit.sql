with firsts as (
    select visitor_id, min(visit_date) as first_visit_date from sessions where visitor_id is not null group by 1
)
select distinct l.lead_id, l.visitor_id, l.created_at, f.first_visit_date
from leads as l join firsts as f on l.visitor_id = f.visitor_id
where l.created_at < f.first_visit_date
