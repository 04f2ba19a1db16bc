with symbols as (
    select distinct upper(rtrim(security_symbol)) as security_symbol,
                    left(upper(rtrim(security_symbol)), 2) as security_class
    from holdings
    where security_symbol is not null
), entries as (
    select distinct upper(rtrim(map_type)) as map_type, upper(rtrim(map_symbol)) as map_symbol,
                    upper(rtrim(global_id)) as map_global_id
    from symbol_map
)
select *, map_symbol is not null as mapped
from symbols
left join entries
  on (map_type || map_symbol = security_symbol
      and security_class not in ('DS', 'CA', 'FC', 'TB', 'MC', 'CM', 'CL', 'PT', 'PE', 'PO', 'CO'))
  or (security_class in ('CL', 'PT', 'PO', 'CO', 'OP')
      and rtrim(replace(map_symbol, '.%', '')) = rtrim(security_symbol[5:10]))
