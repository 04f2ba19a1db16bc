select batch_id, date_trunc('hour', logged_at) as window_start, count(*) as attempts,
       count(*) filter (is_processed = 1) as processed,
       count(*) filter (is_processed = 0) as failed,
       count(*) filter (is_processed = 0 and upper(rtrim(error_in)) = 'STORE') as store_failures,
       count(*) filter (is_processed = 0 and upper(rtrim(error_in)) = 'RATINGS') as ratings_failures
from rating_audit
group by all
