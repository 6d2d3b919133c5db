with clicks as (
    select distinct * from sessions where medium != 'organic'
), counted as (
    select visit_date::date as click_date, source as utm_source, medium as utm_medium, campaign as utm_campaign,
           visitor_id is not null and count(*) over (partition by visitor_id, visit_date::date) > 20 as invalid
    from clicks
), days as (
    select click_date, utm_source, utm_medium, utm_campaign, count(*) as paid_clicks, count(*) filter (invalid) as invalid_clicks
    from counted group by all
), cost as (
    select campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent)::bigint as total_cost
    from (select * from vk_ads union all select * from ya_ads) group by all
)
select d.*, c.total_cost,
       (sign(c.total_cost * d.invalid_clicks)
        * ((200 * abs(c.total_cost * d.invalid_clicks) + d.paid_clicks) // (2 * d.paid_clicks)))::double / 100 as invalid_cost
from days d left join cost c
  on c.campaign_date = d.click_date and c.utm_source = d.utm_source and c.utm_medium = d.utm_medium and c.utm_campaign = d.utm_campaign
