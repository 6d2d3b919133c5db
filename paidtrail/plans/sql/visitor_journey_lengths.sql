with visits as (
    select l.lead_id, l.created_at, s.visit_date, s.source, s.medium != 'organic' as paid, to_json(s)::varchar as whole
    from (select distinct on (lead_id) * from leads where visitor_id is not null) l left join sessions s
      on s.visitor_id = l.visitor_id and s.visit_date <= l.created_at
), journeys as (
    select lead_id, count(distinct whole) filter (paid) as paid_touches,
           date_sub('day', min(visit_date), any_value(created_at)) as days_to_lead,
           first(source order by visit_date desc, source) filter (paid) as utm_source
    from visits group by lead_id
)
select utm_source, paid_touches, days_to_lead, count(*) as leads_count from journeys group by 1, 2, 3
