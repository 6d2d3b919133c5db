with v as (
    select strftime(visit_date, '%d') as visit_day, count(distinct visitor_id) as count_visitors
    from sessions group by 1
), l as (
    select strftime(created_at, '%d') as visit_day, count(distinct lead_id) as leads_count
    from leads group by 1
)
select v.visit_day, v.count_visitors, l.leads_count
from v left join l on v.visit_day = l.visit_day
order by v.visit_day
