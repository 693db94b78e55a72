select date_trunc('day', "timestamp") as day, count(distinct table_name) as table_count
from govern_actions
where date_trunc('day', "timestamp") = (select max(date_trunc('day', "timestamp")) from govern_actions)
group by 1
