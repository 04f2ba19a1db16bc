-- uses: classification_diffs
select field, feed_value, count(*) as tickers
from classification_diffs
where verdict = 'missing_category'
group by all
