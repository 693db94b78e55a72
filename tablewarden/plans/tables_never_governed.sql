select full_name, table_type, comment
from catalog_tables c
where not is_temporary
  and not exists (select 1 from govern_actions a where a.table_name is not null and lower(a.table_name) = lower(c.full_name))
