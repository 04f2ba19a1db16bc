with failed as (
    select batch_id, coalesce(upper(rtrim(error_in)), '') as error_in,
           upper(rtrim(security_identifier)) as listing,
           coalesce((
               select upper(rtrim(market_status))
               from market_history h
               where upper(rtrim(global_id)) = upper(rtrim(security_identifier))
                 and market_status is not null and h.asof_dt <= a.asof_dt
               order by h.asof_dt desc, 1
               limit 1
           ), 'UNKNOWN') as market_status
    from rating_audit a
    where is_processed = 0
)
select batch_id, error_in, market_status, count(*) as failures,
       count(distinct listing) as securities
from failed
group by all
