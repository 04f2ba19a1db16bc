-- uses: resolved_positions
select * exclude (asof_dt, loaded_at) from resolved_positions
