-- The security list, with the date and load time of each position.
-- uses: symbol_resolution, symbol_rule_hits
with listings as (
    select min(columns(*))
    from (
        select ticker, exch_code, global_id, client_security_id, company_name, id_cusip, id_sedol1,
               gics_sector, gics_industry, security_typ
        from market_daily
    ) m
    group by list_transform(
        [m.ticker, m.exch_code, m.global_id, m.client_security_id, m.company_name, m.id_cusip,
         m.id_sedol1, m.gics_sector, m.gics_industry, m.security_typ],
        lambda text: upper(rtrim(text))
    )
)
select coalesce(
           o.short_name,
           if(upper(rtrim(m.exch_code)) = 'US', m.ticker, m.ticker || ' ' || m.exch_code)
       ) as resolved_ticker,
       h.security_symbol, h.cusip, h.security_name, h.portcode,
       h.market_value::decimal(18, 6) as market_value,
       round(h.percent_assets, 6)::decimal(18, 6) as percent_assets,
       left(h.security_symbol, 2) as security_class, h.side,
       case when s.security_class in ('PT', 'PO', 'OP') then 'short'
            when s.security_class in ('CL', 'CO') or upper(rtrim(h.side)) = 'L' then 'long'
            else 'short' end as exposure,
       strftime(h.asof_dt, '%Y-%m-%d') as report_date,
       s.map_type, s.map_symbol, s.map_global_id, m.* exclude (ticker, exch_code),
       h.asof_dt, h.loaded_at
from holdings h
join symbol_resolution s on s.security_symbol = upper(rtrim(h.security_symbol))
left join listings m on upper(rtrim(m.global_id)) = s.map_global_id
left join symbol_rule_hits o on o.kind = 'override' and o.security_symbol = s.security_symbol
anti join symbol_rule_hits x on x.kind = 'exclusion' and x.security_symbol = s.security_symbol
where s.security_class not in ('DS', 'CA', 'FC', 'TB', 'MC', 'CM', 'PE')
  and upper(rtrim(h.side)) in ('L', 'S')
  and upper(rtrim(m.security_typ)) is distinct from 'ETP'
