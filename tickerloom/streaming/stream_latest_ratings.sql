-- uses: rating_response_ingest
select r.file_name, file_id, rating_date, current_rating, previous_rating, rating_trend,
       count(*) over (partition by r.file_name) as usable_responses
from rating_response_ingest r
join landed_files using (file_id)
where outcome = 'ok' and report_ok and rating_date is not null
qualify row_number() over (
    partition by r.file_name order by rating_date desc, received_at, file_id
) = 1
