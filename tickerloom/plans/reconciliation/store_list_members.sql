-- The companies that each configured list's portfolio includes in the research store.
select c.entry_name as list_name, r.child_short_name as short_name
from relationships r
join desk_config c on c.kind = 'list' and c.display_name = r.parent_short_name
where r.rel_type = 'Includes'
