-- uses: market_listings
with sides as (
    select upper(rtrim(global_id)) as match_key, true as is_left,
           [short_name, long_name, crncy] as fields
    from valuation
    union all
    select upper(rtrim(global_id)), false, [canonical, company_name, crncy]
    from (select distinct global_id, canonical, company_name, crncy from market_listings)
), keys as (
    select match_key, count(*) filter (is_left) as lefts, count(*) filter (not is_left) as rights
    from sides
    where match_key is not null
    group by match_key
), compared as (
    select match_key, unnest(['ticker', 'name', 'currency']) as field,
           unnest(['', '.,', '']) as ignored,
           unnest(l.fields) as left_value, unnest(r.fields) as right_value
    from keys
    join sides l using (match_key)
    join sides r using (match_key)
    where lefts = 1 and rights = 1 and l.is_left and not r.is_left
)
select match_key, 'different' as outcome, field, left_value, right_value
from compared
where upper(translate(coalesce(left_value, ''), ignored, ''))
   <> upper(translate(coalesce(right_value, ''), ignored, ''))
union all
select match_key, case when lefts > 1 or rights > 1 then 'duplicate'
                       when rights = 0 then 'left_only' else 'right_only' end, '', null, null
from keys
where lefts <> 1 or rights <> 1
