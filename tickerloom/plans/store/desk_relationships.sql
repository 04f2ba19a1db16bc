with found as (
    select 'classification' as search_name, '' as list_name, *
    from relationships where contains(rel_type, 'GICS')
    union all
    select 'coverage', '', * from relationships
    where rel_type = 'Lead Analyst' or rel_type = 'Secondary Analyst'
    union all
    select 'membership', entry_name, relationships.*
    from relationships
    join desk_config on display_name = parent_short_name
    where kind = 'list' and rel_type = 'Includes'
)
select search_name, list_name, edge_id, rel_type, type_id, parent_id, parent_short_name,
       child_id, child_name, child_short_name, seq
from found
