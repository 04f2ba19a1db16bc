-- uses: listing_states
with observed as (
    select global_id, asof_dt, unnest(['ticker', 'market_status']) as field,
           unnest([ticker, market_status]) as new_value
    from listing_states
)
select global_id, field, asof_dt, lag(asof_dt) over pulls as previous_dt,
       lag(new_value) over pulls as old_value, new_value
from observed
where new_value is not null
window pulls as (partition by global_id, field order by asof_dt)
qualify old_value <> new_value
