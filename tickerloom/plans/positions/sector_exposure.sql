-- uses: resolved_positions
select upper(rtrim(portcode)) as portcode, asof_dt, sector, sector = '' as is_total,
       coalesce(sum(abs(percent_assets)) filter (exposure = 'long'), 0)::decimal(24, 6)
           as long_percent,
       coalesce(sum(abs(percent_assets)) filter (exposure = 'short'), 0)::decimal(24, 6)
           as short_percent,
       (long_percent - short_percent)::decimal(24, 6) as net_percent, count(*) as positions
from (
    select *,
           unnest([coalesce(nullif(upper(rtrim(gics_sector)), ''), 'UNCLASSIFIED'), '']) as sector
    from resolved_positions
)
group by 1, 2, 3
