-- uses: portfolio_weights, portfolio_dates
with later as (
    select d.*, ticker, coalesce(weight, 0) as new_weight
    from portfolio_dates d
    join portfolio_weights w on w.portcode = d.portcode and w.asof_dt = d.asof_dt
    where previous_dt is not null
), earlier as (
    select d.*, ticker, coalesce(weight, 0) as old_weight
    from portfolio_dates d
    join portfolio_weights w on w.portcode = d.portcode and w.asof_dt = d.previous_dt
)
select portcode, asof_dt, previous_dt, ticker,
       case when old_weight is null then 'opened' when new_weight is null then 'closed'
            else 'reweighted' end as change_type,
       old_weight, new_weight,
       (coalesce(new_weight, 0) - coalesce(old_weight, 0))::decimal(20, 8) as weight_change
from later
full join earlier using (portcode, asof_dt, previous_dt, ticker)
where change_type <> 'reweighted' or abs(weight_change) >= 0.5
