select record_id, run_id, table_name, "timestamp", status, evaluation, govern_error,
       case when govern_success then 'green' else 'red' end as success_grade,
       case when evaluation is null or isnan(evaluation) or evaluation < 0 then 'red'
            when evaluation <= 0.7 then 'yellow'
            else 'green' end as score_grade,
       case when sql is null then 'ERROR' when sql = 'SUFFICIENT' then 'SUFFICIENT' else 'PROPOSAL' end as answer_kind,
       case when sql is not null and sql <> 'SUFFICIENT' then 'ACCEPT,DECLINE' else 'ARCHIVE' end as allowed_actions
from govern_actions
where status = 'GENERATED'
