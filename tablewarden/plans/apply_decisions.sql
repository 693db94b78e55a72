with counted as (
  select decision_id, record_id, decided_at, upper(trim(decision)) as value
  from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
), ranked as (
  select *, row_number() over (partition by record_id order by decided_at desc, decision_id desc) as rn,
         count(*) over (partition by record_id) as n
  from counted
)
select a.record_id, coalesce(r.value, a.status) as status, a.status as previous_status,
       r.decided_at, coalesce(r.n, 0) as decision_count
from govern_actions a
left join ranked r on r.record_id = a.record_id and r.rn = 1
