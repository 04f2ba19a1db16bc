select upper(rtrim(security_symbol)) as security_symbol, min(asof_dt) as first_held,
       max(asof_dt) as last_held, min(loaded_at) as first_loaded_at, count(*) as positions
from holdings
where security_symbol is not null
group by 1
