-- uses: security_list, active_securities
with run as (select max(asof_dt) as asof_date from holdings),
wanted as (
    select upper(rtrim(map_global_id)) as listing, 'accounting' as source_system,
           upper(rtrim(security_symbol)) as source_system_security_id
    from security_list
    where report_date = (select asof_date::varchar from run)
    union
    select upper(rtrim(global_id)), 'store', entity_id
    from active_securities a
    join market_daily m on upper(rtrim(a.ticker)) = upper(rtrim(
        if(upper(rtrim(exch_code)) = 'US', m.ticker, m.ticker || ' ' || exch_code)
    ))
),
named as (
    select distinct source_system, source_system_security_id, coalesce((
        select min(feed_code) from market_daily
        where upper(rtrim(global_id)) = listing and length(rtrim(feed_code)) > 7
    ), '/gid/' || listing) as request_identifier
    from wanted
    where listing <> ''
)
select request_identifier, asof_date, 'research' as request_id, source_system,
       source_system_security_id, not exists (
           select 1 from market_requests r
           where upper(rtrim(r.request_id)) = 'RESEARCH' and r.asof_date < run.asof_date
             and upper(rtrim(r.request_identifier)) = upper(rtrim(named.request_identifier))
       ) as is_new
from named, run
