-- uses: rating_change_detection, rating_response_ingest, rating_universe
with changes as (
    select d.*, coalesce(d.store_id, (
        select arg_min(short_name, seq)
        from entities
        where short_name is not null and u.id_isin <> '' and list_contains(aliases, u.id_isin)
    )) as entity
    from rating_change_detection d
    join rating_universe u
      on u.security_symbol = d.security_symbol and u.store_id is not distinct from d.store_id
    where decision in ('insert', 'update')
)
select security_symbol, store_id, entity,
       case when store_id is not null then 'ticker' when entity is not null then 'alias'
            else 'none' end as routed_by,
       current_rating, report_name as attachment_name, sha256(attachment) as attachment_sha256,
       concat(
           coalesce(entity, security_symbol), ' Sustainability Rating',
           ' ' || nullif(current_rating, '')
       ) as subject
from changes
join rating_response_ingest using (file_id)
join landed_files using (file_id)
