with ads as (
    select * from vk_ads union all select * from ya_ads
), counted as (
    select m.*, m.visit_date::date as click_date from ({{last_paid_click}}) m
    where exists (select 1 from ads a where a.campaign_date = m.visit_date::date
                  and a.utm_source = m.utm_source and a.utm_medium = m.utm_medium and a.utm_campaign = m.utm_campaign)
), costs as (
    select d.utm_source, d.utm_medium, d.utm_campaign, coalesce(sum(a.daily_spent), 0)::double as cost
    from (select distinct click_date, utm_source, utm_medium, utm_campaign from counted) d join ads a
      on a.campaign_date = d.click_date and a.utm_source = d.utm_source and a.utm_medium = d.utm_medium and a.utm_campaign = d.utm_campaign
    group by all
), shared as (
    select c.*, k.cost / count(*) over (partition by c.utm_source, c.utm_medium, c.utm_campaign) as share
    from counted c join costs k using (utm_source, utm_medium, utm_campaign) where c.lead_id is not null
)
select l.learning_format, count(*) as leads, count(*) filter (s.status_id = 142) as purchases, sum(s.amount)::bigint as revenue,
       sum(s.share) as total_cost, sum(s.share) / count(*) as cpl
from shared s join (select distinct on (lead_id) * from leads) l using (lead_id) group by l.learning_format
