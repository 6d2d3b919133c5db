with vs as (
    select distinct visitor_id, source from sessions where visitor_id is not null and source is not null
)
select a.source as source_a, b.source as source_b, count(*) as shared_visitors
from vs as a join vs as b on a.visitor_id = b.visitor_id and a.source < b.source
group by 1, 2
