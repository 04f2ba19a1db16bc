with recursive owners as (
    select id, min(owner) filter (owner not in ('', id)) as owner
    from (
        select upper(rtrim(company_id)) as id, upper(rtrim(ultimate_parent_id)) as owner
        from market_daily
    )
    where id <> ''
    group by id
), walks(id, path, next) as (
    select id, [id], owner from owners
    union all
    select w.id, list_append(path, next), o.owner
    from walks w
    left join owners o on o.id = w.next
    where next is not null and not list_contains(path, next)
)
select id as company_id,
       if(next is null, path[-1], list_min(path[list_position(path, next):])) as root_id,
       if(next is null, len(path) - 1, null)::int as depth, next is not null as cyclic
from walks
where next is null or list_contains(path, next)
