-- uses: market_listings, skip_tickers
with feed as (
    select upper(min(canonical)) as match_key, min(company_name) as feed_name
    from market_listings
    where px_last is not null
    group by upper(rtrim(canonical)), upper(rtrim(company_name))
), store as (
    select upper(short_name) as match_key, entity_id, long_name as store_name, seq
    from entities
    anti join skip_tickers on skipped = short_name
    where entity_type = 'Corporate' and not regexp_matches(short_name, '_ACQRD|_PRVT|_DLST')
)
select 'name_mismatch' as section, match_key, entity_id, feed_name, store_name
from feed
join store using (match_key)
where upper(regexp_replace(coalesce(feed_name, ''), '[.,]', '', 'g'))
   <> upper(regexp_replace(coalesce(store_name, ''), '[.,]', '', 'g'))
union all
select 'unknown_ticker', match_key, entity_id, null, store_name
from store
anti join feed using (match_key)
qualify row_number() over (partition by match_key order by seq) = 1
