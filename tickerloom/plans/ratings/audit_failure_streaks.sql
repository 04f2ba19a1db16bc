with attempts as (
    select * replace (upper(rtrim(security_identifier)) as security_identifier)
    from rating_audit
    where security_identifier is not null
)
select security_identifier, count(distinct batch_id) as failed_batches,
       min(batch_id) as first_batch_id, count(*) as attempts,
       first(error_message order by logged_at desc, audit_id desc) as last_error
from attempts a
where not exists (
    select 1 from attempts s
    where s.security_identifier = a.security_identifier and s.is_processed = 1
      and s.batch_id >= a.batch_id
)
group by security_identifier
having failed_batches >= 2
