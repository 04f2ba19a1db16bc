with identifiers as (
    select distinct unnest(['isin', 'cusip', 'sedol']) as id_type,
                    unnest([isin, cusip, sedol]) as id_value
    from rating_master
)
select id_type, id_value, entity_id, short_name,
       count(entity_id) over (partition by id_type, id_value) as matches
from identifiers
left join (select distinct entity_id, short_name, unnest(aliases) as id_value from entities)
    using (id_value)
where id_value <> ''
