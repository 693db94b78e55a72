with last as (
  select lower(table_name) as k, max("timestamp") as last_action
  from govern_actions where table_name is not null group by 1
), t as (select max("timestamp") as t from govern_actions)
select c.full_name, l.last_action,
       floor((epoch_us(t.t) - epoch_us(l.last_action)) / 86400000000)::int as days_since
from catalog_tables c left join last l on lower(c.full_name) = l.k, t
where not c.is_temporary
  and (l.last_action is null or epoch_us(l.last_action) < epoch_us(t.t) - 30 * 86400000000)
