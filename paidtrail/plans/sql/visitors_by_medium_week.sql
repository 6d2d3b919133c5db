select medium, cast(week(visit_date) as bigint) as number_of_week, count(distinct visitor_id) as count_visitors
from sessions group by 1, 2
