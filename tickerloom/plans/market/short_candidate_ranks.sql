-- uses: newest_positions
with companies as (
    select short_name, pe_ntm as pe, rev_growth_ntm_vs_pri_yr_pct as growth, short_interest,
           coalesce((
               select min(nullif(upper(rtrim(gics_sector_name)), ''))
               from market_daily m
               where upper(rtrim(m.global_id)) = upper(rtrim(v.global_id))
           ), 'UNCLASSIFIED') as sector
    from valuation v
)
select short_name, sector,
       if(pe is null, null, percent_rank() over (partition by sector, pe is null order by pe))
           as pe_rank,
       if(growth is null, null,
          percent_rank() over (partition by sector, growth is null order by growth)) as growth_rank,
       if(short_interest is null, null,
          percent_rank() over (partition by sector, short_interest is null order by short_interest))
           as short_interest_rank,
       exists (
           select 1 from newest_positions
           where exposure = 'short' and upper(rtrim(resolved_ticker)) = upper(rtrim(short_name))
       ) as held_short
from companies
