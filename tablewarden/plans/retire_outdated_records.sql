with counted as (
  select record_id, decided_at, decision_id, upper(trim(decision)) as value
  from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
), win as (
  select record_id, max_by(value, (decided_at, decision_id)) as value from counted group by record_id
), ordered as (
  select a.record_id, a.table_name, coalesce(w.value, a.status) as status,
         count(a.sql) over later as newer_answers,
         max(case when a.sql is not null then (a.timestamp, a.record_id) end) over later as newest
  from govern_actions a left join win w using (record_id)
  where a.table_name is not null
  window later as (partition by lower(a.table_name) order by a.timestamp, a.record_id rows between 1 following and unbounded following)
)
select record_id, table_name, newer_answers, newest[2] as newest_record_id, 'OUTDATED' as status
from ordered where status = 'GENERATED' and newer_answers > 0
