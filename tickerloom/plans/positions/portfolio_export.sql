-- uses: listed_positions
select asof_dt, list_name, min(resolved_ticker) as symbol
from listed_positions
where resolved_ticker is not null
group by asof_dt, list_name, upper(rtrim(resolved_ticker))
