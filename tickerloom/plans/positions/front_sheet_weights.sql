-- uses: market_listings, portfolio_weights
with cells as (
    select w.ticker as weighted, map_from_entries(list((c.entry_name, w.weight))) as cell
    from portfolio_weights w
    join desk_config c on c.kind = 'weight' and upper(rtrim(c.portcode)) = w.portcode
    where w.asof_dt = (select max(asof_dt) from holdings)
    group by w.ticker
)
select canonical as short_name, feed_code as feed_symbol,
       if(upper(rtrim(crncy)) = 'USD', px_last, 0)::decimal(19, 6) as px_last_usd,
       cell['weight_01'] as weight_01, cell['weight_02'] as weight_02,
       cell['weight_03'] as weight_03, cell['weight_04'] as weight_04,
       cell['weight_05'] as weight_05, cell['weight_06'] as weight_06,
       cell['weight_07'] as weight_07, cell['weight_08'] as weight_08,
       cell['weight_09'] as weight_09, cell['weight_10'] as weight_10,
       cell['weight_11'] as weight_11, cell['weight_12'] as weight_12,
       cell['weight_13'] as weight_13, cell['weight_14'] as weight_14
from market_listings
left join cells on weighted = upper(rtrim(canonical))
