-- Earliest paid visit of each visitor with the first lead from then on.
with click as (
    select distinct on (visitor_id) * from sessions where medium <> 'organic'
    order by visitor_id, visit_date, source, medium, campaign
)
select distinct on (click.visitor_id)
       click.visitor_id, click.visit_date, click.source as utm_source, click.medium as utm_medium,
       click.campaign as utm_campaign, leads.lead_id, leads.created_at, leads.amount, leads.closing_reason, leads.status_id
from click left join leads on leads.visitor_id = click.visitor_id and leads.created_at >= click.visit_date
order by click.visitor_id, leads.created_at, leads.lead_id, leads.amount, leads.status_id, leads.closing_reason
