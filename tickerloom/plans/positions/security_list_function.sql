-- uses: newest_positions
select unnest([if(exposure = 'long', 'long', 'Short'), '']) as side_argument, resolved_ticker,
       security_symbol, cusip, side, exposure, market_value, percent_assets, report_date, global_id
from newest_positions
where upper(rtrim(portcode)) = '@ALLBOOKS'
