with r as (
  select * from (select *, row_number() over (partition by request_id) as k from model_replies) where k = 1
)
select request_id, purpose,
       coalesce(state = 'COMPLETED', false) and coalesce(len(attachments), 0) > 0 as success,
       case when coalesce(state = 'COMPLETED', false) and coalesce(len(attachments), 0) > 0
            then list_filter(attachments, lambda x: x is not null)[-1] end as text,
       case when coalesce(state = 'COMPLETED', false) and coalesce(len(attachments), 0) > 0 then null
            when state = 'COMPLETED' then 'Unexpected length of attachements = 0'
            else 'Unexpected status = ' || coalesce(state, 'UNKNOWN') end as error,
       coalesce(len(attachments), 0)::int as attachments
from r
