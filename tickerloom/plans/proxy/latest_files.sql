-- The latest landed copy of each file.
select *
from landed_files
qualify row_number() over (partition by kind, file_name order by received_at desc, file_id desc) = 1
