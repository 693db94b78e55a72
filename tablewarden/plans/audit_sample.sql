select record_id, table_name, status, evaluation, sql, "timestamp"
from govern_actions
where (('0x' || substr(md5(concat_ws('|', '0', (record_id)::varchar, 'audit')), 1, 15))::bigint) < 11529215046068470
