-- uses: proxy_manifest_ingest
with meetings as (
    select distinct meeting_id, meeting_date, upper(rtrim(cusip)) as cusip,
                    (select max(asof_dt) from holdings) as today
    from proxy_manifest_ingest
    where well_formed
)
select meeting_id, meeting_date, m.cusip, (meeting_date - today)::int as days_ahead,
       count(distinct upper(rtrim(portcode))) as portfolios,
       coalesce(sum(market_value), 0)::decimal(24, 2) as market_value
from meetings m
left join holdings h
  on h.asof_dt = today and upper(rtrim(h.cusip)) = m.cusip and upper(rtrim(side)) = 'L'
 and security_type_code ilike 'cs%'
where meeting_date >= today and m.cusip <> ''
group by 1, 2, 3, 4
