select date_trunc('day', "timestamp") as day,
       case when evaluation is null or isnan(evaluation) or evaluation < 0 then 'red'
            when evaluation <= 0.7 then 'yellow'
            else 'green' end as score_grade,
       count(*) as record_count
from govern_actions
group by 1, 2
