-- uses: classification_diffs, stored_classifications
with types as (
    select rel_type as field, arg_min(type_id, seq) as type_id
    from relationships
    where type_id is not null and parent_id in (select entity_id from stored_classifications)
    group by rel_type
), steps as (
    select *, unnest(['reject', 'insert', 'delete']) as action
    from classification_diffs
    join stored_classifications using (ticker)
    left join types using (field)
    where verdict = 'actionable'
)
select ticker, field, action, entity_id as parent_id, type_id,
       if(action = 'delete',
          [sector_edge_id, industry_edge_id, sub_industry_edge_id][field[1]::int], null) as edge_id,
       if(action = 'insert', category_id, null) as child_id
from steps
where (action = 'reject') = (type_id is null) and (action <> 'delete' or stored_value <> '')
