-- uses: manifest_lines, latest_files
select l.* exclude (file_id, received_at, well_formed),
       coalesce(c.display_name, '') as policy_description,
       coalesce(c.short_name, '') as policy_code, well_formed
from manifest_lines l
left join desk_config c on c.entry_name = 'policy_' || l.policy_id
where l.file_id in (select file_id from latest_files)
