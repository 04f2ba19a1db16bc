-- uses: active_securities, security_master_history
with found as (
    select entity_id, upper(rtrim(a.ticker)) as name, coalesce(
        list(distinct global_id) filter (valid_to is null), list(distinct global_id)
    ) as listings
    from active_securities a
    join security_master_history p on p.ticker = upper(rtrim(a.ticker))
    group by 1, 2
),
wanted as (
    select entity_id, short_name as old_short_name, global_id,
           case market_status when 'ACQU' then '_ACQRD' when 'DLST' then '_DLST'
                              when 'PRIV' then '_PRVT' end as marker,
           concat(ticker, marker) as new_short_name
    from found
    join security_master_history on global_id = listings[1] and valid_to is null
    join entities using (entity_id)
    where len(listings) = 1 and ticker is not null and new_short_name <> name
)
select entity_id, old_short_name, new_short_name, global_id,
       case when count(*) over (partition by new_short_name) > 1 or exists (
                select 1 from entities e
                where upper(rtrim(e.short_name)) = w.new_short_name and e.entity_id <> w.entity_id
            ) then 'conflict'
            when marker is not null then 'retire' else 'rename' end as action,
       (select count(*) from relationships where w.entity_id in (parent_id, child_id)) as edges
from wanted w
