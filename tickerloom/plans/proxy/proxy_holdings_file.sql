with stock as (
    select upper(cusip) as cusip, (
        select min(asof_dt) from holdings e
        where upper(rtrim(e.security_symbol)) = upper(rtrim(h.security_symbol))
    ) as first_held
    from holdings h
    where asof_dt = (select max(asof_dt) from holdings where asof_dt <= date '2024-03-24')
      and upper(rtrim(portfolio_name)) = '@ALLBOOKS'
      and security_type_code ilike 'cs%' and h.cusip is not null
)
select *, concat(cusip, '|NONE|', strftime(first_held, '%m/%d/%Y')) as line from stock
