select table_name, record_id, run_id, "timestamp", status, evaluation, sql
from (
  select *, row_number() over (partition by table_name order by "timestamp" desc, record_id desc) as rn
  from govern_actions
  where table_name is not null
)
where rn = 1
