select source, medium, strftime(visit_date, '%d') as visit_day, count(distinct visitor_id) as count_visitors
from sessions where source = 'vk' or source = 'yandex' group by 1, 2, 3
