-- uses: newest_positions, coverage_portfolio, note_ingest
with held as (
    select upper(rtrim(resolved_ticker)) as ticker, asof_dt,
           count(distinct upper(rtrim(portcode))) as portfolios,
           coalesce(sum(abs(market_value)), 0)::decimal(28, 6) as gross_value
    from newest_positions
    where resolved_ticker is not null
    group by all
), researched as (
    select *,
           exists (
               select 1 from coverage_portfolio
               where seq is not null and upper(rtrim(store_symbol)) = ticker
           ) as covered,
           (
               select max(day)
               from (select unnest(entities) as name, submitted_at::date as day from note_ingest)
               where upper(rtrim(name)) = ticker and day <= asof_dt
           ) as last_note_dt
    from held
)
select * exclude (asof_dt)
from researched
where not covered or last_note_dt is null or asof_dt - last_note_dt > 90
