-- uses: portfolio_weights
with ratings as (
    select upper(rtrim(store_id)) as rated, current_rating,
           ['AAA', 'AA', 'A', 'BBB', 'BB', 'B', 'CCC'] as grades,
           list_position(grades, current_rating) as now,
           list_position(grades, previous_rating) as before
    from rating_master
    qualify row_number() over (
        partition by upper(rtrim(store_id)) order by rating_date desc nulls last, master_id
    ) = 1
)
select portcode, asof_dt, if(now is null, 'UNRATED', current_rating) as grade, count(*) as tickers,
       sum(w.weight)::decimal(24, 8) as weight,
       sum(if(now < before, w.weight, 0))::decimal(24, 8) as upgraded_weight,
       sum(if(now > before, w.weight, 0))::decimal(24, 8) as downgraded_weight
from portfolio_weights w
left join ratings on rated = ticker
where w.weight > 0
group by 1, 2, 3
