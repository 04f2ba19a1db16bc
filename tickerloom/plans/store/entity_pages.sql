select (row_number() over by_id - 1) // 200 + 1 as page_no,
       ((row_number() over by_id - 1) % 200 + 1)::int as position_no,
       entity_id, short_name, long_name
from entities
where entity_type = 'Corporate'
window by_id as (order by entity_id)
