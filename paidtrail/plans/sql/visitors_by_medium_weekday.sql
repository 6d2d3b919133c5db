select medium, rpad(dayname(visit_date), 9, ' ') as day_of_week, count(distinct visitor_id) as count_visitors
from sessions
group by medium, rpad(dayname(visit_date), 9, ' '), isodow(visit_date)
order by isodow(visit_date)
