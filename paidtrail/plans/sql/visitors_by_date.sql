select cast(visit_date as date) as visit_date, count(distinct visitor_id) as count_visitors
from sessions group by 1
