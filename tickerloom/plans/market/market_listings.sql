-- The market rows with their canonical ticker.
select *, if(upper(rtrim(exch_code)) = 'US', ticker, ticker || ' ' || exch_code) as canonical
from market_daily
