-- uses: portfolio_dates
with held as (
    select distinct upper(rtrim(portcode)) as portcode,
                    upper(rtrim(security_symbol)) as security_symbol, asof_dt
    from holdings
    where security_symbol is not null
), starts as (
    select h.portcode, h.security_symbol, h.asof_dt as first_dt
    from held h
    join portfolio_dates d on d.portcode = h.portcode and d.asof_dt = h.asof_dt
    anti join held p
      on p.portcode = h.portcode and p.security_symbol = h.security_symbol
     and p.asof_dt = d.previous_dt
)
select h.portcode, h.security_symbol, first_dt, max(asof_dt) as last_dt, count(*) as days_held,
       max(asof_dt) = (select max(asof_dt) from holdings) as still_held
from held h
asof join starts s
  on s.portcode = h.portcode and s.security_symbol = h.security_symbol and h.asof_dt >= s.first_dt
group by 1, 2, 3
