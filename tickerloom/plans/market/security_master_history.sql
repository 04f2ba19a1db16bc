-- uses: listing_states
with starts as (
    select *
    from listing_states
    window pulls as (partition by global_id order by asof_dt)
    qualify row_number() over pulls = 1
         or ticker is distinct from lag(ticker) over pulls
         or company_name is distinct from lag(company_name) over pulls
         or market_status is distinct from lag(market_status) over pulls
)
select global_id, (row_number() over periods)::int as version_no, asof_dt as valid_from,
       lead(asof_dt) over periods as valid_to, ticker, company_name, market_status
from starts
window periods as (partition by global_id order by asof_dt)
