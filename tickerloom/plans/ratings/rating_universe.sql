-- uses: newest_positions
with securities as (
    select security_symbol, resolved_ticker as store_id, min(security_name) as security_name,
           min(cusip) as cusip, min(map_symbol) as map_symbol, min(map_global_id) as global_id,
           min(id_cusip) as id_cusip, min(id_sedol1) as id_sedol1
    from newest_positions
    group by 1, 2
), identified as (
    select *, (
        select min(id_isin) from market_daily m where upper(rtrim(m.global_id)) = s.global_id
    ) as id_isin
    from securities s
)
select security_symbol, store_id, security_name, cusip, map_symbol, global_id, id_isin, id_cusip,
       id_sedol1,
       case when id_isin is not null then 'isin' when id_cusip is not null then 'cusip'
            when id_sedol1 is not null then 'sedol' when map_symbol is not null then 'ticker'
       end as id_type,
       coalesce(id_isin, id_cusip, id_sedol1, map_symbol) as id_value
from identified
