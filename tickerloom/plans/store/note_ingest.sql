with lines as (
    select received_at, file_id, unnest(parts) as line, generate_subscripts(parts, 1) as line_no
    from (select *, string_split(body_text, chr(10)) as parts from landed_files)
    where kind = 'note_export'
), notes as (
    select *, if(json_valid(line), line, null)::json as note from lines
)
select note ->> 'id' as note_id, note ->> 'parent_id' as parent_id,
       coalesce(note ->> '$.entities[*]', []) as entities, note ->> 'entry_type' as entry_type,
       note ->> 'subject' as subject, note ->> 'body' as body, note ->> 'submitter' as submitter,
       if(regexp_full_match(note ->> 'submitted_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'),
          try_strptime(note ->> 'submitted_at', '%Y-%m-%dT%H:%M:%S'), null) as submitted_at,
       count(*) over (partition by note ->> 'id') as versions
from notes
where json_type(note, '$.id') = 'VARCHAR' and (note ->> 'id') <> ''
qualify row_number() over (
    partition by note ->> 'id' order by received_at desc, file_id desc, line_no desc
) = 1
