select medium, count(distinct visitor_id) as count_visitors from sessions group by medium
