-- uses: proxy_manifest_ingest, latest_files
with mentions as (
    select report_name, true as listed from proxy_manifest_ingest
    union all
    select file_name, false from landed_files where kind = 'proxy_report'
), names as (
    select report_name, count(*) filter (listed) as manifest_lines,
           count(*) filter (not listed) as copies
    from mentions
    group by report_name
)
select names.*, octet_length(attachment) as size_bytes, sha256(attachment) as sha256,
       case when copies = 0 then 'missing' when manifest_lines = 0 then 'unlisted'
            when size_bytes > 0 then 'ok' else 'empty' end as status
from names
left join latest_files on kind = 'proxy_report' and file_name = report_name
