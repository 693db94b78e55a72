select decision_id, record_id, decision, decided_at, reviewer
from review_decisions d
where not exists (select 1 from govern_actions a where a.record_id = d.record_id)
