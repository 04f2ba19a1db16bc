-- uses: resolved_positions
select * from resolved_positions where asof_dt = (select max(asof_dt) from holdings)
