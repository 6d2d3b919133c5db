with terms as (
    select distinct visitor_id, visit_date,
           list_filter(regexp_split_to_array(lower(url_decode(replace(
               regexp_extract(regexp_extract(landing_page, '^[^?]*\?([^#]*)', 1), '(?:^|&)utm_term=([^&]*)', 1), '+', ' '))), '[ -]'),
               lambda w: w <> '') as words
    from sessions where visitor_id is not null
), runs as (
    select visitor_id, visit_date, words, unnest(range(1, len(words) + 1)) as start from terms
), phrases as (
    select distinct visitor_id, visit_date, array_to_string(words[start:start + n - 1], ' ') as phrase
    from runs, (select unnest([1, 2, 3]) as n) where start + n - 1 <= len(words)
), won as (
    select distinct phrase, lead_id, amount, status_id
    from phrases p join leads l on l.visitor_id = p.visitor_id and created_at >= visit_date
)
select phrase, visitors, coalesce(n, 0) as leads, coalesce(bought, 0) as purchases, revenue
from (select phrase, count(distinct visitor_id) as visitors from phrases group by 1)
left join (select phrase, count(*) as n, count(*) filter (status_id = 142) as bought, sum(amount)::bigint as revenue
           from won group by 1) using (phrase)
