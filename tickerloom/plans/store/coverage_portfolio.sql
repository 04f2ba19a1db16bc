select short_name as store_symbol, seq
from entities
where entity_type = 'Corporate' and short_name in (
    select unnest([parent_short_name, child_short_name])
    from relationships
    where rel_type in ('Lead Analyst', 'Secondary Analyst')
)
union all
select 'STORE_DUMMY_SYMBOL', null
