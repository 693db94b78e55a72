with c as (
  select catalog_name, schema_name, comment,
         regexp_replace(comment, '^\s+|\s+$', '', 'g') as trimmed
  from catalog_tables where not is_temporary
), s as (
  select catalog_name, schema_name,
         case when comment is null then 'MISSING'
              when trimmed = '' then 'EMPTY'
              when lower(trimmed) in ('table for storing data', 'generated table', 'data', 'todo', 'tmp', 'table.')
                   or len(list_distinct(list_transform(regexp_split_to_array(trimmed, '\s+'), lambda x: lower(x)))) < 3 then 'VAGUE'
              else 'CANDIDATE' end as state
  from c
)
select catalog_name, schema_name, count(*) as table_count,
       count(*) filter (where state = 'MISSING') as missing,
       count(*) filter (where state = 'EMPTY') as empty,
       count(*) filter (where state = 'VAGUE') as vague,
       count(*) filter (where state = 'CANDIDATE') as candidate
from s group by 1, 2
