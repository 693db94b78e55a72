select run_id,
       count(*) as records,
       count(distinct table_name) as table_count,
       count(*) filter (where govern_success) as succeeded,
       count(*) filter (where not coalesce(govern_success, false)) as failed,
       count(*) filter (where sql = 'SUFFICIENT') as sufficient,
       count(*) filter (where sql is not null and sql <> 'SUFFICIENT') as proposals,
       avg(case when evaluation is not null and not isnan(evaluation) and evaluation >= 0
                then evaluation::double end) as mean_score,
       min("timestamp") as started,
       max("timestamp") as ended
from govern_actions
where run_id is not null
group by run_id
