-- uses: newest_positions
with links as (
    select rel_type, unnest([parent_id, child_id]) as analyst,
           unnest([child_id, parent_id]) as company
    from relationships
    where rel_type in ('Lead Analyst', 'Secondary Analyst')
), covers as (
    select analyst, company, upper(rtrim(short_name)) as ticker, min(rel_type) as role
    from links
    join entities on entity_id = company and entity_type = 'Corporate'
    group by all
), held as (
    select analyst, count(distinct ticker) as tickers, sum(abs(market_value)) as gross
    from (select distinct analyst, ticker from covers)
    join newest_positions on upper(rtrim(resolved_ticker)) = ticker
    group by analyst
)
select entity_id, short_name,
       (select count(*) from covers c where c.analyst = entity_id and role = 'Lead Analyst')
           as lead_companies,
       (select count(*) from covers c where c.analyst = entity_id and role <> 'Lead Analyst')
           as secondary_companies,
       coalesce(tickers, 0) as held_tickers, coalesce(gross, 0)::decimal(28, 6) as gross_value
from entities
left join held on analyst = entity_id
where entity_type = 'Contact'
