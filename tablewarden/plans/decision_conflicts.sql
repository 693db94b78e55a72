with counted as (
  select d.decision_id, d.record_id, d.decided_at, upper(trim(d.decision)) as value
  from review_decisions d
  where upper(trim(d.decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
    and exists (select 1 from govern_actions a where a.record_id = d.record_id)
), ranked as (
  select *, row_number() over (partition by record_id order by decided_at desc, decision_id desc) as rn
  from counted
), agg as (
  select record_id, count(*) as decisions, list_sort(list(distinct value)) as decision_values,
         max(case when rn = 1 then value end) as final_decision,
         max(case when rn = 1 then decided_at end) = max(case when rn = 2 then decided_at end) as same_second
  from ranked
  group by record_id
)
select record_id, decisions, decision_values, final_decision, coalesce(same_second, false) as same_second
from agg
where len(decision_values) >= 2
