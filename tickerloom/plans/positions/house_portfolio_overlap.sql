-- uses: portfolio_weights
select p.asof_dt, p.portcode, h.portcode as house_portcode, count(*) as shared_tickers,
       sum(least(p.weight, h.weight))::decimal(24, 8) as overlap_weight
from portfolio_weights p
join portfolio_weights h on h.asof_dt = p.asof_dt and h.ticker = p.ticker
where p.weight > 0 and h.weight > 0 and p.portcode <> h.portcode
  and h.portcode in (select upper(rtrim(portcode)) from desk_config where kind = 'weight')
group by 1, 2, 3
