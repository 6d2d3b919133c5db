select rpad(dayname(created_at), 9, ' ') as day_of_week, count(distinct lead_id) as leads_count
from leads
group by rpad(dayname(created_at), 9, ' '), isodow(created_at)
order by isodow(created_at)
