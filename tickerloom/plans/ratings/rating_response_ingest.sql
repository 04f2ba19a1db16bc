with responses as (
    select *, if(json_valid(body_text), body_text, null)::json -> '$.result.issuers' as issuers
    from landed_files
    where kind = 'rating_response'
), counted as (
    select *, case when json_type(issuers) is distinct from 'ARRAY' then 'unreadable'
                   when json_array_length(issuers) = 0 then 'no_issuer'
                   when json_array_length(issuers) = 1 then 'ok' else 'many_issuers' end as outcome,
           if(outcome = 'ok', json_extract(issuers, '$[0]'), null) as issuer
    from responses
)
select file_id, file_name, outcome,
       if(regexp_full_match(issuer ->> 'IVA_RATING_DATE', '\d{4}-\d\d-\d\d'),
          try_cast(issuer ->> 'IVA_RATING_DATE' as date), null) as rating_date,
       issuer ->> 'IVA_COMPANY_RATING' as current_rating,
       issuer ->> 'IVA_PREVIOUS_RATING' as previous_rating,
       issuer ->> 'IVA_RATING_TREND' as rating_trend,
       issuer ->> 'IVA_RATING_ANALYSIS' as rating_analysis,
       nullif(replace(regexp_extract(content_disposition, 'filename=([^\r\n]*)', 1), '"', ''), '')
           as report_name,
       report_name is not null and attachment is not null as report_ok
from counted
