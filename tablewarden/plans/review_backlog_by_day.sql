with settled as (
  select record_id, min(decided_at) as settled_at from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED') group by record_id
), moves as (
  select date_trunc('day', timestamp) as day, 1 as came_in, 0 as settled from govern_actions where status = 'GENERATED'
  union all
  select date_trunc('day', greatest(settled_at, timestamp)), 0, 1
  from govern_actions join settled using (record_id) where status = 'GENERATED'
), days as (
  select unnest(generate_series(min(day), max(day), interval 1 day)) as day from moves
)
select day, coalesce(sum(came_in), 0)::bigint as came_in, coalesce(sum(settled), 0)::bigint as settled,
       (sum(coalesce(sum(came_in), 0) - coalesce(sum(settled), 0)) over (order by day))::bigint as waiting
from days left join moves using (day) group by day
