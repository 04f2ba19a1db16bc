-- uses: classification_change_plan
select * exclude (seq), false as inserted
from relationships
where edge_id not in (select edge_id from classification_change_plan where action = 'delete')
union all
select null, field, type_id, parent_id, p.short_name, child_id, c.short_name, c.short_name, true
from classification_change_plan
join entities p on p.entity_id = parent_id
join entities c on c.entity_id = child_id
where action = 'insert'
