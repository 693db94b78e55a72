with c as (
  select full_name, comment,
         regexp_replace(comment, '^\s+|\s+$', '', 'g') as trimmed
  from catalog_tables where not is_temporary
), w as (
  select *, case when trimmed is null or trimmed = '' then []::varchar[] else regexp_split_to_array(trimmed, '\s+') end as words
  from c
)
select full_name,
       case when comment is null then 'MISSING'
            when trimmed = '' then 'EMPTY'
            when lower(trimmed) in ('table for storing data', 'generated table', 'data', 'todo', 'tmp', 'table.')
                 or len(list_distinct(list_transform(words, lambda x: lower(x)))) < 3 then 'VAGUE'
            else 'CANDIDATE' end as comment_state,
       coalesce(len(words), 0)::int as word_count,
       coalesce(length(comment), 0)::int as char_count
from w
