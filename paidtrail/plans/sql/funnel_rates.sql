with mart as ({{last_paid_click}}),
c as (
    select count(distinct visitor_id) as count_visitors, count(distinct lead_id) as count_leads,
           count(distinct case when amount <> 0 then lead_id end) as count_buyers
    from mart
)
select count_visitors, count_leads, count_buyers,
       case when (count_visitors) is null or (count_visitors) = 0 or (100 * count_leads) is null then null else cast((sign(100 * count_leads) * sign(count_visitors) * ((200 * abs(cast(100 * count_leads as hugeint)) + abs(cast(count_visitors as hugeint))) // (2 * abs(cast(count_visitors as hugeint))))) / 100.0 as decimal(38, 2)) end as per_leads,
       case when (count_leads) is null or (count_leads) = 0 or (100 * count_buyers) is null then null else cast((sign(100 * count_buyers) * sign(count_leads) * ((200 * abs(cast(100 * count_buyers as hugeint)) + abs(cast(count_leads as hugeint))) // (2 * abs(cast(count_leads as hugeint))))) / 100.0 as decimal(38, 2)) end as per_buyers
from c
