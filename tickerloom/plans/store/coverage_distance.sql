with recursive companies as (
    select entity_id from entities where entity_type = 'Corporate'
), links as (
    select unnest([parent_id, child_id]) as here, unnest([child_id, parent_id]) as there
    from relationships
    where rel_type = 'Supplier' and parent_id in (from companies) and child_id in (from companies)
), reached(entity_id, hops, nearest_id) using key (entity_id) as (
    select entity_id, 0, entity_id
    from companies
    where entity_id in (
        select unnest([parent_id, child_id])
        from relationships
        where rel_type in ('Lead Analyst', 'Secondary Analyst')
    )
    union all
    select there, min(hops) + 1, min(nearest_id)
    from reached
    join links on here = entity_id
    where there not in (select entity_id from recurring.reached)
    group by there
)
select * from companies left join reached using (entity_id)
