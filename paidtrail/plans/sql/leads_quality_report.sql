with firsts as (
    select visitor_id, min(visit_date) as first_visit from sessions where visitor_id is not null group by 1
), linked as (
    select l.*, f.first_visit from leads as l left join firsts as f on l.visitor_id = f.visitor_id
)
select count(*) as row_count,
       count(distinct lead_id) as distinct_leads,
       count(*) - (select count(*) from (select distinct * from leads)) as repeated_rows,
       count(distinct case when visitor_id is null then lead_id end) as null_visitor_leads,
       count(distinct case when visitor_id is not null and first_visit is null then lead_id end) as orphan_leads,
       count(distinct case when created_at < first_visit then lead_id end) as early_leads,
       count(distinct case when amount is null then lead_id end) as null_amount_leads,
       count(distinct case when amount = 0 then lead_id end) as zero_amount_leads,
       count(distinct case when amount < 0 then lead_id end) as negative_amount_leads
from linked
