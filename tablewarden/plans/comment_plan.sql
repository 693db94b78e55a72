with counted as (
  select record_id, decided_at, decision_id, upper(trim(decision)) as value
  from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
), win as (
  select record_id, value from (
    select *, row_number() over (partition by record_id order by decided_at desc, decision_id desc) as rn
    from counted) where rn = 1
), accepted as (
  select a.record_id, a.table_name, a.sql
  from govern_actions a left join win w using (record_id)
  where coalesce(w.value, a.status) = 'ACCEPTED'
), parsed as (
  select record_id, table_name, sql,
         regexp_matches(sql, '(?i)^\s*COMMENT\s+ON\s+TABLE\s+([^\s''"]+)\s+IS\s*''([^'']*(?:''''[^'']*)*)''\s*;?\s*\z') as ok,
         regexp_extract(sql, '(?i)^\s*COMMENT\s+ON\s+TABLE\s+([^\s''"]+)\s+IS\s*''([^'']*(?:''''[^'']*)*)''\s*;?\s*\z', 1) as name,
         regexp_extract(sql, '(?i)^\s*COMMENT\s+ON\s+TABLE\s+([^\s''"]+)\s+IS\s*''([^'']*(?:''''[^'']*)*)''\s*;?\s*\z', 2) as lit
  from accepted
), judged as (
  select record_id, table_name, lit,
         case when sql is null or sql = 'SUFFICIENT' then 'NO_SQL'
              when not ok then 'BAD_FORM'
              when table_name is null or lower(name) <> lower(table_name) then 'OTHER_TABLE'
              when strpos(lit, '\') > 0 then 'BACKSLASH' end as reason
  from parsed
)
select record_id, table_name,
       case when reason is null then 'planned' else 'rejected' end as verdict,
       case when reason is null then replace(lit, '''''', '''') end as comment_text,
       reason
from judged
