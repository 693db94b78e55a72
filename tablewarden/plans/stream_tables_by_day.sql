select date_trunc('day', "timestamp") as day, count(distinct table_name) as table_count
from govern_actions
group by 1
