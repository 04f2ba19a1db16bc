-- uses: rating_change_detection, rating_response_ingest, rating_universe
with ratings as (
    select file_id, rating_date, current_rating, previous_rating, rating_trend, rating_analysis
    from rating_response_ingest
), hits as (
    select m.master_id, first(d.file_id order by d.incoming_date desc, d.file_id desc) as file_id
    from rating_master m
    join rating_change_detection d
      on d.decision = 'update' and upper(rtrim(d.security_symbol)) = upper(rtrim(m.security_symbol))
     and (d.store_id is null or upper(rtrim(d.store_id)) = upper(rtrim(m.store_id)))
    group by m.master_id
)
select *, 'kept' as action from rating_master anti join hits using (master_id)
union all by name
select m.* exclude (
           rating_date, current_rating, previous_rating, rating_trend, rating_analysis,
           db_update_time
       ),
       r.* exclude (file_id), date '2024-03-29' as db_update_time, 'updated' as action
from rating_master m
join hits using (master_id)
join ratings r using (file_id)
union all by name
select u.store_id, u.security_symbol, security_name, cusip, global_id, id_isin as isin,
       id_sedol1 as sedol, map_symbol as ticker, r.* exclude (file_id),
       date '2024-03-29' as db_insert_time, 'inserted' as action
from rating_change_detection d
join rating_universe u
  on u.security_symbol = d.security_symbol and u.store_id is not distinct from d.store_id
join ratings r using (file_id)
where decision = 'insert'
