select distinct lead_id, visitor_id, created_at, amount, status_id
from leads as l
where visitor_id is null
   or not exists (select 1 from sessions as s where s.visitor_id = l.visitor_id)
