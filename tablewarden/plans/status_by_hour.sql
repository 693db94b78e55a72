select date_trunc('hour', "timestamp") as hour, status, count(status) as record_count
from govern_actions
group by 1, 2
