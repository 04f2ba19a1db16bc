-- Wildcards are rewritten as a glob; its own special characters are first wrapped or escaped.
with rules as (
    select entry_name, kind, short_name,
           '*' || upper(symbol_pattern).replace('\', '\\').regexp_replace('([*?])', '[\1]', 'g')
               .replace('[^', '[!').translate('%_', '*?') || '*' as pattern
    from desk_config
    where kind in ('exclusion', 'override')
), symbols as (
    select upper(rtrim(security_symbol)) as symbol, count(*) as positions
    from holdings
    group by symbol
)
select entry_name, kind, short_name, symbol as security_symbol, coalesce(positions, 0) as positions
from rules
left join symbols on symbol glob pattern
