with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as steps
    from embeddings
    where len(list_filter(embedding, lambda x: x is null or not isfinite(x))) = 0
),
scored as (
    select asked.vec_id as query_id, found.vec_id,
        list_inner_product(asked.steps, found.steps)::bigint as score
    from vectors as asked
    join vectors as found on asked.vec_id <> found.vec_id
    where asked.vec_id % 50 = 0
)
select query_id,
    row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
    vec_id, score
from scored
qualify rank <= 5
