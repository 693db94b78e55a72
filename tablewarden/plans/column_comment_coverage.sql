select full_name, count(*) as column_count,
       count(*) filter (where comment is not null and regexp_replace(comment, '^\s+|\s+$', '', 'g') <> '') as commented,
       (count(*) filter (where comment is not null and regexp_replace(comment, '^\s+|\s+$', '', 'g') <> ''))::double / count(*)::double as share
from catalog_columns group by full_name
