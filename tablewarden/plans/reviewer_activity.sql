select reviewer, date_trunc('day', decided_at) as day,
       count(*) as decisions,
       count(*) filter (where upper(trim(decision)) = 'ACCEPTED') as accepted,
       count(*) filter (where upper(trim(decision)) = 'DECLINED') as declined,
       count(*) filter (where upper(trim(decision)) = 'ARCHIVED') as archived
from review_decisions
group by 1, 2
