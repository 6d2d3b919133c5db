-- Each lead split equally over the distinct paid visits at or before it.
with lead_rows as (
    select distinct lead_id, visitor_id, created_at, amount from leads where visitor_id is not null
), touches as (
    select distinct visitor_id, visit_date, source, medium, campaign
    from sessions where medium is not null and medium <> 'organic'
), pairs as (
    select l.lead_id, l.amount, t.source, t.medium, t.campaign,
           count(*) over (partition by l.lead_id) as m
    from lead_rows as l join touches as t on t.visitor_id = l.visitor_id and t.visit_date <= l.created_at
)
select source as utm_source, medium as utm_medium, campaign as utm_campaign,
       sum(1.0 / m) as credited_leads, sum(coalesce(amount, 0) * 1.0 / m) as credited_revenue
from pairs
group by 1, 2, 3
