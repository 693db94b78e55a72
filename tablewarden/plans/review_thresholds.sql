with counted as (
  select record_id, decided_at, decision_id, upper(trim(decision)) as value
  from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
), win as (
  select record_id, max_by(value, (decided_at, decision_id)) as value from counted group by record_id
), proposals as (
  select coalesce(w.value, a.status) as status, a.evaluation + 0::float as score
  from govern_actions a left join win w using (record_id)
  where a.sql is not null and a.sql <> 'SUFFICIENT' and not isnan(a.evaluation) and a.evaluation >= 0
), thresholds as (
  select distinct score as threshold from proposals where status in ('ACCEPTED', 'DECLINED')
), counts as (
  select t.threshold, count(*) filter (p.status = 'ACCEPTED') as accepted,
         count(*) filter (p.status = 'DECLINED') as declined, count(*) filter (p.status = 'GENERATED') as waiting
  from thresholds t join proposals p on p.score >= t.threshold group by t.threshold
)
select threshold, accepted, declined, waiting, accepted / (accepted + declined)::double as precision,
       accepted / nullif((select count(*) from proposals where status = 'ACCEPTED'), 0)::double as recall
from counts
