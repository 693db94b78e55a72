select table_name, sql, count(*) as times, count(distinct run_id) as runs,
       min("timestamp") as first_seen, max("timestamp") as last_seen
from govern_actions
where table_name is not null and sql is not null and sql <> 'SUFFICIENT'
group by table_name, sql
having count(*) >= 2
