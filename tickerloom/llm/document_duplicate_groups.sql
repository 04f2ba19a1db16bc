with recursive worded as (
    select doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
shingles as (
    select distinct doc_id,
        unnest(list_transform(
            range(1, greatest(len(words), 2)), lambda n: concat_ws(' ', words[n], words[n + 1])
        )) as shingle
    from worded
    where len(words) > 0
),
sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents
    left join shingles using (doc_id)
    group by doc_id
),
meetings as (
    select one.doc_id as a, other.doc_id as b, count(*) as shared
    from shingles as one
    join shingles as other using (shingle)
    group by all
),
links as (
    select a, b
    from meetings
    join sizes as one on one.doc_id = a
    join sizes as other on other.doc_id = b
    where 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
reached as (
    select doc_id, doc_id as member from documents
    union
    select doc_id, b from reached join links on member = a
)
select doc_id, n_shingles, min(member) as component_id, doc_id = min(member) as kept
from reached
join sizes using (doc_id)
group by doc_id, n_shingles
