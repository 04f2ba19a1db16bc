with counts as (
    select 'entity' as record_kind, entity_type as type_name, count(*) as records
    from entities
    group by entity_type
    union all
    select 'relationship', rel_type, count(*) from relationships group by rel_type
)
select *, first(type_name) over (
    partition by record_kind, upper(rtrim(type_name)) order by records desc, type_name
) as usual_spelling
from counts
