with loads as (
    select upper(rtrim(h.portcode)) as portfolio, asof_dt, count(*) as positions,
           count(*) - count(distinct h) as repeated_rows,
           count(*) filter (loaded_at::date - asof_dt > 1) as late_rows,
           count(*) filter (
               security_symbol is null or market_value is null or percent_assets is null
               or coalesce(upper(rtrim(side)), '') not in ('L', 'S')
           ) as bad_rows,
           sum(abs(percent_assets))::decimal(22, 7) as gross_percent
    from holdings h
    group by 1, 2
)
select portfolio as portcode, asof_dt, coalesce(positions, 0) as positions,
       coalesce(repeated_rows, 0) as repeated_rows, coalesce(late_rows, 0) as late_rows,
       coalesce(bad_rows, 0) as bad_rows, gross_percent
from (select portfolio, min(asof_dt) as first_dt, max(asof_dt) as last_dt from loads group by 1)
join (select distinct asof_dt from holdings) on asof_dt between first_dt and last_dt
left join loads using (portfolio, asof_dt)
