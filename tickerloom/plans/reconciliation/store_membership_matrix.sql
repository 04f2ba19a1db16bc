-- uses: store_list_members
pivot (select *, 'X' as mark from store_list_members)
on list_name in (
    'all_books', 'kelvor_long', 'kelvor_short', 'tessalin_long', 'tessalin_short', 'ondrel',
    'brivane', 'mornaq', 'ulven_all', 'ulven_big', 'zephrun', 'kelvor_only', 'ystrade', 'halvyk'
)
using max(mark)
group by short_name
