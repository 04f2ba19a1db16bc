with asked as (
    select asof_date as asof_dt, upper(rtrim(request_identifier)) as identifier, count(*) as asks
    from market_requests
    where upper(rtrim(request_id)) = 'RESEARCH'
    group by all
), answered as (
    select asof_dt, upper(rtrim(request_identifier)) as identifier, count(*) as replies,
           count(global_id) as identified
    from market_history
    group by all
)
select asof_dt, identifier as request_identifier,
       case when replies is null then 'unanswered' when asks is null then 'unrequested'
            when identified = 0 then 'unidentified' end as gap,
       coalesce(asks, 0) as requests, coalesce(replies, 0) as answers
from asked
full join answered using (asof_dt, identifier)
where gap is not null
