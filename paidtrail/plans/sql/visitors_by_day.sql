select strftime(visit_date, '%d') as visit_day, count(distinct visitor_id) as count_visitors
from sessions group by 1 order by 1
