-- Browsing sessions: a new session starts when the pause since the previous visit exceeds 30 minutes.
with v as (
    select visitor_id, visit_date, medium,
           lag(visit_date) over (partition by visitor_id order by visit_date) as prev
    from sessions
    where visitor_id is not null
), flagged as (
    select *, case when prev is null or visit_date > prev + interval 30 minutes then 1 else 0 end as new_session
    from v
), numbered as (
    select *, sum(new_session) over (partition by visitor_id order by visit_date
                                     rows between unbounded preceding and current row) as session_no
    from flagged
)
select visitor_id, min(visit_date) as session_start, max(visit_date) as session_end,
       count(*) as visit_count,
       count(*) filter (where medium is not null and medium <> 'organic') as paid_visits
from numbered
group by visitor_id, session_no
