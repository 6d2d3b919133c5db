with visits as (
    select distinct l.lead_id, l.amount, l.status_id, s.visit_date, s.source, s.medium
    from (select distinct on (lead_id) * from leads) l join sessions s
      on s.visitor_id = l.visitor_id and s.visit_date <= l.created_at and s.medium != 'organic'
), steps as (
    select *, source || '/' || medium as step,
           lag(source || '/' || medium) over (partition by lead_id order by visit_date, source, medium) as before
    from visits
), paths as (
    select lead_id, any_value(amount) as amount, any_value(status_id) as status_id,
           string_agg(step, ' > ' order by visit_date, source, medium) as path
    from steps where step is distinct from before group by lead_id
)
select path, count(*) as leads_count, count(*) filter (status_id = 142) as purchases_count, sum(amount)::bigint as revenue
from paths group by path
