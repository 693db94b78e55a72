select row_number() over (order by "timestamp" desc, record_id) as position,
       record_id, run_id, table_name, govern_success, govern_error, evaluation, sql, status, "timestamp"
from govern_actions
where status = 'GENERATED'
