-- uses: note_ingest
with searches as (
    select distinct unnest([parent_short_name, child_short_name]) as entity,
                    unnest([child_short_name, parent_short_name]) as submitter
    from relationships
    where rel_type = 'Lead Analyst'
)
select entity, submitter, note_id, entry_type, subject, submitted_at
from searches
join note_ingest using (submitter)
where list_contains(entities, entity) and parent_id is null
