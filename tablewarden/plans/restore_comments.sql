with changes as (
  select lower(full_name) as name, changed_at, change_id, old_comment, new_comment,
         changed_at <= timestamptz '2026-07-01 00:00:00+00' as earlier
  from comment_changes
), known as (
  select name, count(*) filter (not earlier) as later_changes,
         first(case when earlier then new_comment else old_comment end
               order by earlier desc, case when earlier then -epoch_us(changed_at) else epoch_us(changed_at) end,
                        case when earlier then -change_id else change_id end) as restored_comment
  from changes group by name
)
select t.full_name, t.comment as current_comment, k.restored_comment, k.later_changes
from catalog_tables t join known k on k.name = lower(t.full_name)
where not t.is_temporary and t.comment is distinct from k.restored_comment
