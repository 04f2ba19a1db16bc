-- uses: rating_change_detection, rating_note_outbox, rating_refresh
with attempts as (
    select upper(rtrim(target)) as company, attempt, status_code, reason
    from store_answers join range(1, 4) tries(attempt) on attempt_no <= attempt
    where upper(rtrim(action)) = 'NOTE'
    qualify row_number() over (
        partition by company, attempt order by attempt_no desc, answer_id desc
    ) = 1
),
last_answers as (
    select * from attempts
    where attempt = 3 or status_code not in (429, 500, 502, 503, 504)
    qualify row_number() over (partition by company order by attempt) = 1
),
notes as (
    select *, case
        when entity is null then 'no_entity'
        when not exists (
            select 1 from entities where entity_type = 'Corporate' and short_name = entity
        ) then 'unknown_entity'
        when attachment_sha256 = sha256('') then 'no_attachment'
    end as obstacle
    from rating_note_outbox
),
uploads as (
    select security_symbol, store_id, status_code::varchar as upload_rc,
           case when obstacle is not null then 'held'
                when status_code between 200 and 299 then 'delivered'
                else 'failed' end as note_status,
           case when status_code is null then coalesce(obstacle, 'no_answer')
                when note_status = 'failed' then reason end as upload_error
    from notes left join last_answers on obstacle is null and company = upper(rtrim(entity))
)
select d.security_symbol, d.store_id, d.decision,
       case when d.decision <> 'unchanged'
            then (select coalesce(max(batch_id), 0) + 1 from rating_audit) end as batch_id,
       case when note_status = 'delivered' then 1
            when d.decision <> 'unchanged' then 0 end as is_processed,
       case when note_status <> 'delivered' then 'Store'
            when d.decision not in ('insert', 'update', 'unchanged') then 'Ratings' end as error_in,
       note_status, upload_rc, upload_error,
       coalesce(added.store_id, stored.store_id) as store_short_name,
       coalesce(added.isin, stored.isin) as isin,
       coalesce(added.current_rating, stored.current_rating) as current_rating,
       coalesce(added.rating_date, stored.rating_date) as rating_date
from rating_change_detection d
left join uploads u
    on u.security_symbol = d.security_symbol and u.store_id is not distinct from d.store_id
left join rating_refresh stored on stored.master_id = d.master_id
left join (select * from rating_refresh where action = 'inserted') added
    on added.security_symbol = d.security_symbol and added.store_id is not distinct from d.store_id
