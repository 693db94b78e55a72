with counted as (
  select record_id, decided_at, decision_id, upper(trim(decision)) as value
  from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
), win as (
  select record_id, value, decided_at from (
    select *, row_number() over (partition by record_id order by decided_at desc, decision_id desc) as rn
    from counted) where rn = 1
), accepted as (
  select a.record_id, a.table_name, a.sql, coalesce(w.decided_at, a."timestamp") as effective_at
  from govern_actions a left join win w using (record_id)
  where coalesce(w.value, a.status) = 'ACCEPTED'
), parsed as (
  select record_id, table_name, effective_at,
         regexp_matches(sql, '(?i)^\s*COMMENT\s+ON\s+TABLE\s+([^\s''"]+)\s+IS\s*''([^'']*(?:''''[^'']*)*)''\s*;?\s*\z') as ok,
         regexp_extract(sql, '(?i)^\s*COMMENT\s+ON\s+TABLE\s+([^\s''"]+)\s+IS\s*''([^'']*(?:''''[^'']*)*)''\s*;?\s*\z', 1) as name,
         regexp_extract(sql, '(?i)^\s*COMMENT\s+ON\s+TABLE\s+([^\s''"]+)\s+IS\s*''([^'']*(?:''''[^'']*)*)''\s*;?\s*\z', 2) as lit
  from accepted
  where sql is not null and sql <> 'SUFFICIENT'
), planned as (
  select record_id, table_name, effective_at, replace(lit, '''''', '''') as comment_text
  from parsed
  where ok and lower(name) = lower(table_name) and strpos(lit, '\') = 0
), ranked as (
  select c.full_name, c.comment as old_comment, p.comment_text as new_comment, p.record_id,
         row_number() over (partition by c.full_name order by p.effective_at desc, p.record_id desc) as rn
  from catalog_tables c join planned p on lower(c.full_name) = lower(p.table_name)
  where not c.is_temporary
)
select full_name, old_comment, new_comment, record_id from ranked where rn = 1
