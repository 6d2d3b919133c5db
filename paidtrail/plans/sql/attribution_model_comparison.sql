with touches as (
    select distinct l.lead_id, coalesce(l.amount, 0) as amount, s.visit_date, s.source, s.medium, s.campaign,
           pow(0.5, epoch(l.created_at - s.visit_date) / 604800.0) as weight
    from (select distinct on (lead_id) * from leads) l join sessions s
      on s.visitor_id = l.visitor_id and s.visit_date <= l.created_at and s.medium != 'organic'
), parts as (
    select *,
           (row_number() over (partition by lead_id order by visit_date desc, source, medium, campaign nulls last) = 1)::int as last_part,
           (row_number() over (partition by lead_id order by visit_date, source, medium, campaign nulls last) = 1)::int as first_part,
           1.0::double / count(*) over (partition by lead_id) as linear_part,
           weight / sum(weight) over (partition by lead_id) as decay_part
    from touches
)
select source as utm_source, medium as utm_medium, campaign as utm_campaign,
       sum(last_part)::double as last_leads, sum(first_part)::double as first_leads,
       sum(linear_part) as linear_leads, sum(decay_part) as decay_leads,
       sum(last_part * amount)::double as last_revenue, sum(first_part * amount)::double as first_revenue,
       sum(linear_part * amount) as linear_revenue, sum(decay_part * amount) as decay_revenue
from parts group by 1, 2, 3
