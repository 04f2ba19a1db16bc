-- Each listing's folded ticker, name and status on each of its pull dates.
select upper(rtrim(global_id)) as global_id, asof_dt,
       min(upper(rtrim(if(upper(rtrim(exch_code)) = 'US', ticker, ticker || ' ' || exch_code))))
           as ticker,
       min(upper(rtrim(company_name))) as company_name,
       min(upper(rtrim(market_status))) as market_status
from market_history
where global_id is not null
group by 1, 2
