with counted as (
  select record_id, decided_at, decision_id, upper(trim(decision)) as value
  from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
), win as (
  select record_id, value from (
    select *, row_number() over (partition by record_id order by decided_at desc, decision_id desc) as rn
    from counted) where rn = 1
), state as (
  select a.table_name, a.sql, coalesce(w.value, a.status) as status
  from govern_actions a left join win w using (record_id)
)
select table_name,
       count(*) filter (where status = 'ACCEPTED') as accepted,
       count(*) filter (where status = 'DECLINED') as declined,
       (count(*) filter (where status = 'ACCEPTED'))::double / count(*)::double as acceptance_rate
from state
where table_name is not null and status in ('ACCEPTED', 'DECLINED')
  and sql is not null and sql <> 'SUFFICIENT'
group by table_name
