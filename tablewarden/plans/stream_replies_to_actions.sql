with r as (
  select * from (select *, row_number() over (partition by request_id) as k from model_replies) where k = 1
), f as (
  select *,
         coalesce(state = 'COMPLETED', false) and coalesce(len(attachments), 0) > 0 as ok,
         list_filter(attachments, lambda x: x is not null)[-1] as last_text
  from r
), c as (
  select request_id, run_id, table_name, received_at, ok as success,
         case when ok then last_text end as text,
         case when ok then null
              when state = 'COMPLETED' then 'Unexpected length of attachements = 0'
              else 'Unexpected status = ' || coalesce(state, 'UNKNOWN') end as error
  from f where purpose = 'comment'
), s as (
  select parent_request_id, score from (
    select parent_request_id,
           case when ok and regexp_matches(last_text, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                then try_cast(regexp_replace(last_text, '^\s+|\s+$', '', 'g') as float) end as score,
           row_number() over (partition by parent_request_id order by received_at desc, request_id desc) as rn
    from f where purpose = 'score' and parent_request_id is not null)
  where rn = 1
), h as (
  select c.*, s.score, md5('action-record|' || c.request_id) as m from c left join s on s.parent_request_id = c.request_id
)
select substr(m, 1, 8) || '-' || substr(m, 9, 4) || '-' || substr(m, 13, 4) || '-' || substr(m, 17, 4) || '-' || substr(m, 21, 12) as record_id,
       run_id, table_name, success as govern_success, error as govern_error, score as evaluation, text as sql,
       'GENERATED' as status, received_at as "timestamp"
from h
