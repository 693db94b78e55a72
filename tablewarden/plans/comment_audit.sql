with counted as (
  select record_id, decided_at, decision_id, upper(trim(decision)) as value
  from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
), win as (
  select record_id, max_by(value, (decided_at, decision_id)) as value, max(decided_at) as decided_at
  from counted group by record_id
), accepted as (
  select a.record_id, a.table_name, coalesce(w.decided_at, a.timestamp) as effective_at,
         regexp_extract(sql, '(?i)^\s*COMMENT\s+ON\s+TABLE\s+([^\s''"]+)\s+IS\s*''([^'']*(?:''''[^'']*)*)''\s*;?\s*\z', 1) as name,
         regexp_extract(sql, '(?i)^\s*COMMENT\s+ON\s+TABLE\s+([^\s''"]+)\s+IS\s*''([^'']*(?:''''[^'']*)*)''\s*;?\s*\z', 2) as lit
  from govern_actions a left join win w using (record_id)
  where coalesce(w.value, a.status) = 'ACCEPTED'
), planned as (
  select record_id, table_name, effective_at, replace(lit, '''''', '''') as comment_text
  from accepted where name <> '' and lower(name) = lower(table_name) and strpos(lit, '\') = 0
), explained as (
  select c.change_id, max_by(p.record_id, (p.effective_at, p.record_id)) as record_id
  from comment_changes c join planned p
    on lower(p.table_name) = lower(c.full_name) and p.comment_text = c.new_comment and p.effective_at <= c.changed_at
  group by c.change_id
)
select c.full_name, c.change_id, c.changed_at, c.changed_by, e.record_id,
       case when e.record_id is null then 'OUTSIDE' else 'GOVERNED' end as finding
from comment_changes c left join explained e using (change_id)
union all
select table_name, null, null, null, record_id, 'NOT_RECORDED'
from planned where record_id not in (select record_id from explained)
