-- Each resolved position once per configured list that it belongs to.
-- uses: resolved_positions
select c.entry_name as list_name, p.*
from resolved_positions p
join desk_config c on c.kind = 'list' and upper(rtrim(c.portcode)) = upper(rtrim(p.portcode))
where case upper(rtrim(c.side)) when 'LONG' then exposure = 'long'
                                when 'SHORT' then exposure = 'short' else true end
