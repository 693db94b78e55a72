with r as (
  select * from (select *, row_number() over (partition by request_id) as k from model_replies) where k = 1
), c as (
  select request_id, run_id, table_name,
         case when coalesce(state = 'COMPLETED', false) and coalesce(len(attachments), 0) > 0
              then list_filter(attachments, lambda x: x is not null)[-1] end as answer,
         md5('score-request|' || request_id) as m
  from r where purpose = 'comment'
)
select substr(m, 1, 8) || '-' || substr(m, 9, 4) || '-' || substr(m, 13, 4) || '-' || substr(m, 17, 4) || '-' || substr(m, 21, 12) as request_id,
       request_id as parent_request_id, run_id, table_name, answer
from c
