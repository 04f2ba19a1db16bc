select h.*, r.source_system_security_id, r.source_system
from market_history h
left join market_requests r
  on upper(rtrim(r.request_identifier)) = upper(rtrim(h.request_identifier))
 and r.asof_date = h.asof_dt and upper(rtrim(r.request_id)) = 'RESEARCH'
where h.asof_dt = (select max(asof_dt) from market_history)
  and upper(rtrim(h.security_typ)) <> 'EQUITY INDEX'
qualify row_number() over (
    partition by upper(rtrim(global_id))
    order by list_position(['ACCOUNTING', 'STORE'], upper(rtrim(source_system))) nulls last,
             h.request_identifier, global_id, ticker, exch_code, market_sector_des, security_typ,
             market_status, company_name, id_cusip, id_sedol1, id_isin, source_system_security_id,
             source_system
) = 1
