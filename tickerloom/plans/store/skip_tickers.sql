select upper(regexp_replace(short_name, '\r$', '')) as skipped
from desk_config
where kind = 'skip_ticker'
