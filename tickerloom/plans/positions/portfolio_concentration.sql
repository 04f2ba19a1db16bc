-- uses: portfolio_weights
with sized as (
    select *, abs(weight) as size, sum(abs(weight)) over (partition by portcode, asof_dt) as gross,
           row_number() over (partition by portcode, asof_dt order by abs(weight) desc, ticker)
               as place
    from portfolio_weights
    where weight <> 0
)
select portcode, asof_dt, count(*) as tickers, sum(size)::decimal(24, 8) as gross_weight,
       arg_min(ticker, place) as largest_ticker,
       sum(size / gross) filter (place <= 10) as top10_share,
       sum(pow(size / gross, 2)) as herfindahl
from sized
group by portcode, asof_dt
