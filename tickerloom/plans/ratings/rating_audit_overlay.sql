select batch_id, audit_id, coalesce(m.isin, h.id_isin) as isin,
       coalesce(m.security_name, h.company_name) as security_name, m.store_id as store_short_name,
       is_processed
from rating_audit a
join market_history h
  on h.asof_dt = a.asof_dt and upper(rtrim(h.global_id)) = upper(rtrim(security_identifier))
left join rating_master m using (master_id)
