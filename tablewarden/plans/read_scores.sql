with r as (
  select * from (select *, row_number() over (partition by request_id) as k from model_replies) where k = 1
), t as (
  select request_id, parent_request_id,
         case when state = 'COMPLETED' and coalesce(len(attachments), 0) > 0
              then list_filter(attachments, lambda x: x is not null)[-1] end as text
  from r where purpose = 'score'
)
select request_id, parent_request_id, text,
       case when regexp_matches(text, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
            then try_cast(regexp_replace(text, '^\s+|\s+$', '', 'g') as float) end as score
from t
