-- The dates on which each portfolio has rows, each with the one before it.
select *, lag(asof_dt) over (partition by portcode order by asof_dt) as previous_dt
from (select distinct upper(rtrim(portcode)) as portcode, asof_dt from holdings)
