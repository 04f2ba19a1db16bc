-- uses: proxy_manifest_ingest, market_listings
with companies as (
    select file_name, line_no, report_name, upper(rtrim(company_id)) as company
    from proxy_manifest_ingest
    join market_daily on upper(rtrim(id_sedol1)) = nullif(upper(rtrim(sedol)), '')
    union
    select file_name, line_no, report_name, upper(rtrim(company_id))
    from proxy_manifest_ingest
    join market_daily on upper(rtrim(id_cusip)) = nullif(upper(rtrim(cusip)), '')
    union
    select file_name, line_no, report_name, upper(rtrim(company_id))
    from proxy_manifest_ingest
    join market_daily on upper(rtrim(id_isin)) = nullif(upper(rtrim(isin)), '')
)
select file_name, line_no, report_name, company_id, global_id, canonical as ticker
from companies
join market_listings on upper(rtrim(company_id)) = company
