-- uses: name_reconciliation, market_listings
with asking as (
    select entity_id, match_key, upper(rtrim(translate(store_name, '.,', ''))) as ours
    from name_reconciliation
    where section = 'unknown_ticker'
), offered as (
    select upper(rtrim(canonical)) as feed_ticker,
           upper(rtrim(translate(company_name, '.,', ''))) as theirs
    from market_listings
    where px_last is not null and canonical is not null
), pairs as (
    -- DuckDB counts edits in bytes, so each wide character is swapped for an unused one-byte one.
    select *, array_to_string(list_distinct(regexp_extract_all(ours || theirs, '[^ -~]')), '')
               as wide
    from asking
    join offered on abs(length(ours) - length(theirs)) <= 2
    where ours <> '' and theirs <> ''
)
select entity_id, match_key, feed_ticker,
       min(levenshtein(
           translate(ours, coalesce(wide, ''), 'abcdefghijklmnopqrstuvwxyz'),
           translate(theirs, coalesce(wide, ''), 'abcdefghijklmnopqrstuvwxyz')
       ))::int as distance
from pairs
group by all
having distance <= 2
