-- uses: market_listings
select batch_id, audit_id, canonical as store_symbol, security_identifier, security_name,
       upload_rc, upload_url, error_message, a.asof_dt
from rating_audit a
join market_history h
  on h.asof_dt = a.asof_dt and upper(rtrim(h.global_id)) = upper(rtrim(security_identifier))
join market_listings on upper(rtrim(feed_code)) = upper(rtrim(request_identifier))
where is_processed = 0 and upper(rtrim(error_in)) = 'STORE'
