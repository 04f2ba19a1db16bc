-- uses: proxy_report_routing, proxy_manifest_ingest, latest_files
select l.file_name, l.line_no, r.ticker as entity, 'Proxy Review' as entry_type,
       r.ticker || ' Proxy Vote (' || policy_code || ')' as subject,
       concat_ws(
           chr(10), 'Company Name: ' || company_name, 'Ticker: ' || l.ticker,
           'Meeting ID: ' || meeting_id, 'Voting Policy ID: ' || policy_id,
           'Voting Policy Description: ' || policy_description,
           'Meeting Date: ' || meeting_date_text, 'SEDOL: ' || sedol, 'CUSIP: ' || cusip,
           'ISIN: ' || isin, ''
       ) as body,
       regexp_replace(
           r.ticker || '_' || policy_code || strftime(run_date, '_%Y%m%d.pdf'), '[/*]', '_', 'g'
       ) as attachment_name,
       sha256(f.attachment) as attachment_sha256
from proxy_report_routing r
join proxy_manifest_ingest l on l.file_name = r.file_name and l.line_no = r.line_no
left join latest_files f on f.kind = 'proxy_report' and f.file_name = l.report_name
where r.ticker is not null
