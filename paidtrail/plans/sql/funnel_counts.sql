with mart as ({{last_paid_click}})
select count(distinct visitor_id) as count_visitors, count(distinct lead_id) as count_leads,
       count(distinct case when amount <> 0 then lead_id end) as count_buyers
from mart
