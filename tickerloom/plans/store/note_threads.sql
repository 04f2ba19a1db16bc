-- uses: note_ingest
with recursive threads(note_id, root_id, depth, orphaned) as (
    select note_id, note_id, 0, parent_id is not null
    from note_ingest
    where parent_id is null or parent_id not in (select note_id from note_ingest)
    union all
    select n.note_id, root_id, depth + 1, orphaned
    from threads t
    join note_ingest n on n.parent_id = t.note_id
)
select note_id, root_id, depth, orphaned,
       nullif(count(root_id) over (partition by root_id), 0) as thread_notes
from note_ingest
left join threads using (note_id)
