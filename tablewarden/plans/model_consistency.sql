with answers as (
  select lower(table_name) as table_name, timestamp as at, sql = 'SUFFICIENT' as sufficient,
         lead(timestamp) over following_one as next_at, lead(sql = 'SUFFICIENT') over following_one as next_sufficient
  from govern_actions where table_name is not null and sql is not null
  window following_one as (partition by lower(table_name) order by timestamp, record_id)
), pairs as (
  select * from answers a where next_at is not null and not exists (
    select 1 from comment_changes c
    where lower(c.full_name) = a.table_name and c.old_comment is distinct from c.new_comment
      and c.changed_at > a.at and c.changed_at <= a.next_at)
)
select table_name, count(*) as pairs, count(*) filter (sufficient <> next_sufficient) as reversals,
       count(*) filter (sufficient <> next_sufficient) / count(*)::double as reversal_rate
from pairs group by table_name
