-- uses: rating_change_detection, rating_universe, rating_response_ingest
-- The batch of a day on which nothing has been refreshed or uploaded yet.
select (select coalesce(max(audit_id), 0) from rating_audit)
           + row_number() over (order by d.security_symbol, d.store_id nulls first) as audit_id,
       (select coalesce(max(batch_id), 0) + 1 from rating_audit) as batch_id,
       master_id, global_id as security_identifier, security_name, 0 as is_processed,
       if(decision in ('insert', 'update'), 'Store', 'Ratings') as error_in,
       null::varchar as upload_rc, null::varchar as upload_url,
       case when error_in = 'Store' then 'not_sent' when decision = 'rejected' then outcome
            else decision end as error_message,
       (select max(asof_dt) from holdings) as asof_dt,
       (select max(asof_dt)::timestamp from holdings) as logged_at
from rating_change_detection d
join rating_universe u
  on u.security_symbol = d.security_symbol and u.store_id is not distinct from d.store_id
left join rating_response_ingest r on r.file_id = d.file_id
where decision <> 'unchanged'
