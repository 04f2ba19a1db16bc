-- uses: active_securities
with last_edges as (
    select parent_id, rel_type, edge_id,
           regexp_replace(child_name, ' - (Sector|Industry|Sub-Industry)$', '') as name
    from relationships
    qualify row_number() over (partition by parent_id, rel_type order by seq desc) = 1
)
select ticker, entity_id, coalesce(s.name, '') as sector, coalesce(i.name, '') as industry,
       coalesce(u.name, '') as sub_industry, s.edge_id as sector_edge_id,
       i.edge_id as industry_edge_id, u.edge_id as sub_industry_edge_id
from active_securities
left join last_edges s on s.parent_id = entity_id and s.rel_type = '1-GICS Sector'
left join last_edges i on i.parent_id = entity_id and i.rel_type = '2-GICS Industry'
left join last_edges u on u.parent_id = entity_id and u.rel_type = '3-GICS Sub-Industry'
