-- uses: skip_tickers
select upper(short_name) as ticker, arg_max(entity_id, seq) as entity_id
from entities
anti join skip_tickers on skipped = upper(short_name)
where entity_type = 'Corporate' and not regexp_matches(upper(short_name), '_ACQRD|_PRVT|_DLST')
group by 1
