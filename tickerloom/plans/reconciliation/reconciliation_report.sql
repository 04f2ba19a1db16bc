-- uses: holdings_reconciliation, name_reconciliation
with breaks as (
    select section from holdings_reconciliation union all select section from name_reconciliation
)
select section, (select max(asof_dt) from holdings) as run_date,
       (select count(*) from breaks b where b.section = s.section) as row_count,
       exists (from breaks) as alert
from unnest(['missing_in_store', 'missing_mapping', 'name_mismatch', 'unknown_ticker']) s(section)
