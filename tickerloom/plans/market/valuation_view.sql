with amounts as (
    select *, (round(round(px_last, 4), 2) * 100)::hugeint as cents from valuation
)
select short_name, long_name,
       round(columns([
           'rev_growth_next_qtr_vs_pri_yr_pct', 'rev_growth_ntm_vs_pri_yr_pct',
           'op_margin_next_qtr_pct', 'op_margin_ntm_vs_pri_yr_pct', 'eps_next_qtr_pct',
           'eps_growth_ntm_vs_pri_yr_pct', 'ev_to_ntm_ebit', 'pe_ntm', 'pe_ntm_plus1',
           'rev_growth_ttm_vs_pri_yr_pct', 'eps_growth_ttm_vs_pri_yr_pct',
           'eps_growth_ntm_plus1_vs_pri_yr_pct', 'short_interest', 'days_to_cover',
           'dividend_yield', 'insider_ownership_pct', 'stock_perf_ttm',
           'stock_perf_ttm_minus_eps_growth_ttm', 'sell_side_buy_rating', 'op_margin_ntm_pct',
           'sales_4wk_pct_chg', 'eps_4wk_pct_chg', 'return_to_sell_side_px_target'
       ]), 2)::decimal(20, 2),
       round(columns('_pe_last_5yrs'), 1)::decimal(20, 1),
       crncy,
       crncy || if(cents < 0, ' -', ' ')
             || format('{:,}.{:02d}', (abs(cents) // 100)::bigint, (abs(cents) % 100)::int)
           as share_price,
       format('{:,}', round(cur_entp_val)::hugeint) as cur_entp_val,
       format('{:,}', round(round(cur_mkt_cap, 2) * 0.000001)::hugeint) as cur_mkt_cap,
       asof_date
from amounts
