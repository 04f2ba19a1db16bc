-- uses: resolved_positions, ultimate_parents
with companies as (
    select upper(rtrim(global_id)) as listing,
           min(nullif(upper(rtrim(company_id)), '')) as company_id
    from market_daily
    group by 1
)
select upper(rtrim(portcode)) as portcode, asof_dt, root_id,
       sum(abs(percent_assets))::decimal(24, 6) as gross_percent,
       count(distinct company_id) as companies, count(distinct listing) as listings
from resolved_positions
join companies on listing = upper(rtrim(global_id))
join ultimate_parents using (company_id)
group by 1, 2, 3
having gross_percent >= 5
