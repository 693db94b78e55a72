select record_id, run_id, table_name, govern_success, govern_error, evaluation, sql, status, "timestamp"
from govern_actions
