with c as (
  select full_name, comment,
         regexp_replace(comment, '^\s+|\s+$', '', 'g') as trimmed
  from catalog_tables where not is_temporary
), w as (
  select *, case when trimmed is null or trimmed = '' then []::varchar[] else regexp_split_to_array(trimmed, '\s+') end as words
  from c
), s as (
  select full_name,
         case when comment is null then 'MISSING'
              when trimmed = '' then 'EMPTY'
              when lower(trimmed) in ('table for storing data', 'generated table', 'data', 'todo', 'tmp', 'table.')
                   or len(list_distinct(list_transform(words, lambda x: lower(x)))) < 3 then 'VAGUE'
              else 'CANDIDATE' end as comment_state
  from w
), counted as (
  select record_id, decided_at, decision_id, upper(trim(decision)) as value
  from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
), win as (
  select record_id, value from (
    select *, row_number() over (partition by record_id order by decided_at desc, decision_id desc) as rn
    from counted) where rn = 1
), d as (
  select a.record_id, a.table_name, a.sql, a.evaluation, a."timestamp", coalesce(w.value, a.status) as status
  from govern_actions a left join win w using (record_id)
  where a.table_name is not null
), per as (
  select lower(table_name) as k, count(*) as records,
         count(*) filter (where status = 'GENERATED' and sql is not null and sql <> 'SUFFICIENT') as waiting_proposals
  from d group by 1
), last as (
  select k, "timestamp", status, evaluation from (
    select lower(table_name) as k, "timestamp", status, evaluation,
           row_number() over (partition by lower(table_name) order by "timestamp" desc, record_id desc) as rn
    from d) where rn = 1
)
select s.full_name, s.comment_state, coalesce(per.records, 0) as records,
       coalesce(per.waiting_proposals, 0) as waiting_proposals,
       last."timestamp" as last_governed, last.status as last_status, last.evaluation as last_evaluation
from s left join per on per.k = lower(s.full_name) left join last on last.k = lower(s.full_name)
