select date_trunc('day', "timestamp") as day,
       regexp_replace(regexp_extract(govern_error, '^([^\n]*)', 1), '^\s+|\s+$', '', 'g') as error_kind,
       count(*) as record_count
from govern_actions
where govern_error is not null
group by 1, 2
