select date_trunc('minute', "timestamp") as minute, status, count(status) as record_count
from govern_actions
group by 1, 2
