-- The lines of every landed manifest, resent ones included.
with lines as (
    select file_id, file_name, received_at, string_split(parts[1], '|') as header,
           unnest(parts) as line, generate_subscripts(parts, 1)::int as line_no
    from (select *, string_split_regex(body_text, '\r?\n') as parts from landed_files)
    where kind = 'proxy_manifest'
), found as (
    select *, string_split(line, '|') as fields,
           ['CompanyName', 'Ticker', 'MeetingID', 'VotingPolicyID', 'MeetingDate', 'SEDOL', 'CUSIP',
            'ISIN'] as wanted
    from lines
    where line_no > 1 and line <> ''
), picked as (
    select *, [coalesce(fields[list_position(header, name)], '') for name in wanted] as v from found
)
select file_id, received_at, file_name, line_no,
       coalesce(try_strptime(regexp_extract(file_name, '\d{8}'), '%m%d%Y'), received_at)::date
           as run_date,
       v[1] as company_name, v[2] as ticker, v[3] as meeting_id, v[4] as policy_id,
       v[5] as meeting_date_text,
       if(regexp_full_match(v[5], '\d\d/\d\d/\d{4}'), try_strptime(v[5], '%m/%d/%Y'), null)::date
           as meeting_date,
       v[6] as sedol, v[7] as cusip, v[8] as isin, v[3] || '_' || v[4] || '.pdf' as report_name,
       list_has_all(header, wanted) and len(fields) = len(header) as well_formed
from picked
