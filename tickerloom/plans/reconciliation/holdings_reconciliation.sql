-- uses: listed_positions, store_list_members
with keyed as (
    select *, if(resolved_ticker <> '', upper(resolved_ticker), security_symbol) as match_key
    from listed_positions
    where asof_dt = (select max(asof_dt) from holdings)
)
select match_key,
       if(coalesce(resolved_ticker, '') = '' and global_id is null,
          'missing_mapping', 'missing_in_store') as section,
       coalesce(resolved_ticker, '') as mapped_symbol, report_date, security_symbol, cusip,
       security_name,
       array_to_string(list_sort(list_distinct(list(list_name) over (partition by match_key))), ',')
           as lists
from keyed
anti join store_list_members m on upper(m.short_name) = match_key
qualify row_number() over (
    partition by match_key
    order by list_name, security_symbol, cusip, security_name, resolved_ticker, global_id
) = 1
