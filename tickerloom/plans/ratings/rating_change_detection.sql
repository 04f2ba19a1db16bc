-- uses: rating_universe, rating_response_ingest, latest_files
with stored as (
    select * from rating_master
    qualify master_id = min(master_id) over (partition by security_symbol)
)
select u.security_symbol, u.store_id, r.file_id, m.master_id, r.rating_date as incoming_date,
       m.rating_date as stored_date,
       case when id_type is null then 'no_identifier'
            when r.file_id is null then 'no_response'
            when outcome <> 'ok' then 'rejected'
            when master_id is not null and (incoming_date is null or incoming_date <= stored_date)
                then 'unchanged'
            when not report_ok then 'download_failed'
            when master_id is null then 'insert' else 'update' end as decision
from rating_universe u
left join latest_files f on f.kind = 'rating_response' and f.file_name = id_type || '/' || id_value
left join rating_response_ingest r on r.file_id = f.file_id
left join stored m on m.security_symbol = u.security_symbol
