-- uses: portfolio_export, store_list_members
with exported as (
    select list_name, upper(rtrim(symbol)) as ticker, asof_dt from portfolio_export
), held as (
    select list_name, ticker from exported where asof_dt = (select max(asof_dt) from holdings)
), stored as (
    select list_name, upper(rtrim(short_name)) from store_list_members where short_name is not null
), breaks as (
    select *, 'add' as action from (from held except from stored)
    union all
    select *, 'remove' from (from stored except from held)
)
select list_name, ticker, action, min(asof_dt) as first_exported, max(asof_dt) as last_exported,
       count(asof_dt) as days_exported
from breaks
left join exported using (list_name, ticker)
group by all
