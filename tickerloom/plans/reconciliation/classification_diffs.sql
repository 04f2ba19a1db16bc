-- uses: stored_classifications, market_listings
with feed as (
    select min(canonical) as ticker,
           [min(gics_sector_name), min(gics_industry_group_name),
            nullif(min(gics_sub_industry_name), 'Q')] as levels
    from market_listings
    where length(rtrim(feed_code)) > 7
    group by upper(rtrim(canonical)), upper(rtrim(gics_sector_name)),
             upper(rtrim(gics_industry_group_name)), upper(rtrim(gics_sub_industry_name))
    qualify count(*) over (partition by min(canonical)) = 1
), compared as (
    select ticker, unnest(['1-GICS Sector', '2-GICS Industry', '3-GICS Sub-Industry']) as field,
           unnest([sector, industry, sub_industry]) as stored_value,
           coalesce(replace(unnest(levels), ',', ''), '') as feed_value
    from stored_classifications
    join feed using (ticker)
), categorised as (
    select *, (
        select arg_max(entity_id, seq)
        from entities
        where entity_type = field[3:] and feed_value <> ''
          and regexp_replace(short_name, ' - (Sector|Industry|Sub-Industry)$', '') = feed_value
    ) as category_id
    from compared
    where upper(stored_value) <> upper(feed_value)
)
select *, case when feed_value = '' then 'empty_feed'
               when category_id is null then 'missing_category' else 'actionable' end as verdict
from categorised
