with edges as (
    select r.*, p.entity_id as known_parent, p.short_name as parent_now,
           c.entity_id as known_child, c.short_name as child_now,
           first(edge_id) over (partition by rel_type, parent_id, child_id order by r.seq)
               as first_id
    from relationships r
    left join entities p on p.entity_id = parent_id
    left join entities c on c.entity_id = child_id
), edge_flaws(record_id, problem, detail) as (
    select edge_id, 'repeated', first_id from edges
    where first_id <> edge_id and rel_type is not null
    union all select edge_id, 'self_loop', parent_id from edges where parent_id = child_id
    union all select edge_id, 'unknown_parent', parent_id from edges where known_parent is null
    union all select edge_id, 'unknown_child', child_id from edges where known_child is null
    union all select edge_id, 'outdated_parent_name', parent_now from edges
    where parent_now is not null and parent_now is distinct from parent_short_name
    union all select edge_id, 'outdated_child_name', child_now from edges
    where child_now is not null and child_now is distinct from child_short_name
)
select 'relationship' as record_kind, * from edge_flaws
union all
select 'entity', entity_id, 'no_short_name', coalesce(long_name, '')
from entities
where short_name is null or rtrim(short_name) = ''
union all
select 'entity', entity_id, 'shared_short_name',
       first(entity_id) over (partition by entity_type, upper(rtrim(short_name)) order by seq)
           as first_id
from entities
where rtrim(short_name) <> '' and entity_type is not null
qualify first_id <> entity_id
