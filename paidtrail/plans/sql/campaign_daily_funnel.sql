-- Mart rolled up per click date and campaign.
with mart as ({{last_paid_click}})
select cast(visit_date as date) as visit_date, utm_source, utm_medium, utm_campaign,
           count(visitor_id) as visitors_count, count(lead_id) as leads_count,
           count(*) filter (where status_id = 142) as purchases_count,
           cast(sum(amount) as bigint) as revenue
    from mart
    group by cast(visit_date as date), utm_source, utm_medium, utm_campaign
