-- uses: symbol_resolution, listing_states
with held as (
    select upper(rtrim(portcode)) as portcode, asof_dt,
           upper(rtrim(security_symbol)) as security_symbol,
           sum(market_value)::decimal(24, 2) as market_value
    from holdings
    group by 1, 2, 3
)
select portcode, p.asof_dt, security_symbol, global_id, market_status, m.asof_dt as status_dt,
       market_value
from held p
join (select distinct security_symbol, map_global_id from symbol_resolution) using (security_symbol)
asof join (from listing_states where market_status is not null) m
  on m.global_id = map_global_id and p.asof_dt >= m.asof_dt
where market_status <> 'ACTV'
