-- uses: latest_market_data
select master_id, security_symbol, m.global_id, store_short_name,
       if(upper(rtrim(exch_code)) = 'US', l.ticker, l.ticker || ' ' || exch_code) as feed_ticker,
       market_status, if(store_short_name is null, 'no_short_name', 'different') as problem
from rating_master m
join latest_market_data l on upper(rtrim(l.global_id)) = upper(rtrim(m.global_id))
where feed_ticker is not null
  and upper(rtrim(store_short_name)) is distinct from upper(rtrim(feed_ticker))
