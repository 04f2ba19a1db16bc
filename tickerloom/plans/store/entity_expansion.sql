select entity_id, short_name, entity_type, count(edge_id) as edge_count,
       coalesce(list(coalesce(rel_type, '') order by r.seq) filter (edge_id is not null), [])
           as rel_types,
       coalesce(list(child_id order by r.seq) filter (edge_id is not null), []) as child_ids
from entities
left join relationships r on parent_id = entity_id
group by entity_id, short_name, entity_type
