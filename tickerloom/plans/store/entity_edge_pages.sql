with paged as (
    select *, (row_number() over (partition by parent_id order by seq) - 1) // 200 + 1 as page
    from relationships
)
select entity_id, coalesce(page, 1) as page_no, short_name, entity_type,
       count(edge_id) as edge_count,
       coalesce(list(coalesce(rel_type, '') order by r.seq) filter (edge_id is not null), [])
           as rel_types,
       coalesce(list(child_id order by r.seq) filter (edge_id is not null), []) as child_ids
from entities
left join paged r on parent_id = entity_id
group by entity_id, page, short_name, entity_type
