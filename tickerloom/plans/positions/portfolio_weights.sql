-- uses: resolved_positions
select upper(rtrim(portcode)) as portcode, asof_dt, upper(rtrim(resolved_ticker)) as ticker,
       sum(percent_assets)::decimal(19, 8) as weight, count(*) as positions
from resolved_positions
where resolved_ticker is not null
group by 1, 2, 3
