with recursive carried as (
    select distinct upper(rtrim(global_id)) as id, unnest([1, 2, 3, 4]) as kind,
           nullif(upper(rtrim(unnest([company_id, id_cusip, id_sedol1, id_isin]))), '') as value
    from market_daily
    where global_id is not null
), reached(id, other) as (
    select id, id from carried
    union
    select r.id, b.id
    from reached r
    join carried a on a.id = r.other
    join carried b on b.kind = a.kind and b.value = a.value
)
select r.id as global_id, min(other) as cluster_id, count(distinct other) as listings,
       count(distinct value) as companies
from reached r
join carried c on c.id = r.other and c.kind = 1
group by r.id
