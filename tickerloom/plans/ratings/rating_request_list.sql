-- uses: rating_universe
with statuses as (
    select id_type, id_value, coalesce((
        select upper(rtrim(market_status))
        from market_history h
        where upper(rtrim(h.global_id)) = u.global_id and market_status is not null
          and h.asof_dt <= (select max(asof_dt) from holdings)
        order by h.asof_dt desc, 1
        limit 1
    ), 'UNKNOWN') as status
    from rating_universe u
    where id_value <> ''
)
select id_type, id_value, count(*) as securities,
       string_agg(distinct status, ',' order by status) as market_statuses,
       bool_or(status in ('ACTV', 'UNKNOWN')) as ask
from statuses
group by all
