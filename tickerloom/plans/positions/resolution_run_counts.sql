-- uses: resolved_positions, market_listings
with before as (
    select portcode, asof_dt, security_symbol, side, count(*) as rows_in from holdings group by all
), after as (
    select portcode, asof_dt, security_symbol, side, count(*) as rows_out,
           count(*) filter (resolved_ticker is null) as unresolved
    from resolved_positions
    group by all
), counts as (
    select upper(rtrim(portcode)) as portcode, asof_dt, sum(rows_in)::bigint as positions,
           sum(if(rows_out is null, rows_in, 0))::bigint as dropped,
           sum(if(rows_out > rows_in, rows_in, 0))::bigint as multiplied,
           coalesce(sum(rows_out), 0)::bigint as output_rows,
           coalesce(sum(unresolved), 0)::bigint as unresolved_rows
    from before
    left join after using (portcode, asof_dt, security_symbol, side)
    group by 1, 2
), held as (
    select distinct upper(rtrim(portcode)) as portcode, asof_dt,
                    upper(rtrim(resolved_ticker)) as held_ticker
    from resolved_positions
)
select counts.*, count(distinct held_ticker) as tickers, count(canonical) as sheet_rows
from counts
left join held using (portcode, asof_dt)
left join market_listings on upper(rtrim(canonical)) = held_ticker
group by all
