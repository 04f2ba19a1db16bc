with carried as (
    select unnest(['cusip', 'sedol', 'isin']) as id_type,
           upper(rtrim(unnest([id_cusip, id_sedol1, id_isin]))) as id_value, company_id
    from market_daily
), counted as (
    select id_type, id_value, count(*) as market_rows,
           count(distinct upper(rtrim(company_id))) as companies
    from carried
    where id_value <> ''
    group by all
), valued as (
    select *, [strpos('123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', c)
               for c in string_split(id_value[:-2], '')] as body
    from counted
), weighted as (
    select *, case id_type
        when 'cusip' then list_transform(body, lambda v, i: v * (2 - i % 2))
        when 'sedol' then list_transform(body, lambda v, i: v * [1, 3, 1, 7, 3, 9][i] % 10)
        else list_transform(
            string_split(reverse(array_to_string(body, '')), ''),
            lambda d, i: try_cast(d as bigint) * (1 + i % 2)
        )
    end as terms
    from valued
)
select id_type, id_value,
       case when not regexp_full_match(id_value, case id_type
                when 'cusip' then '[A-Z0-9]{8}[0-9]' when 'sedol' then '[A-Z0-9]{6}[0-9]'
                else '[A-Z]{2}[A-Z0-9]{9}[0-9]' end) then 'bad_form'
            when ((10 - list_sum([t // 10 + t % 10 for t in terms]) % 10) % 10)::varchar
                 <> id_value[-1] then 'bad_check_digit'
            else 'valid' end as validity,
       market_rows, companies
from weighted
where validity <> 'valid' or companies > 1
