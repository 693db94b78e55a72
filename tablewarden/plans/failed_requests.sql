with r as (
  select * from (select *, row_number() over (partition by request_id) as k from model_replies) where k = 1
)
select date_trunc('day', received_at) as day, purpose, coalesce(state, 'UNKNOWN') as state, count(*) as requests
from r
where not (coalesce(state = 'COMPLETED', false) and coalesce(len(attachments), 0) > 0)
group by 1, 2, 3
