with declared(entity, columns) as (
  values ('customers', ['customer_id', 'first_name', 'last_name']),
         ('orders', ['order_id', 'customer_id', 'order_date', 'order_status']),
         ('payments', ['payment_id', 'order_id', 'payment_method', 'payment_status', 'payment_amount', 'created'])
), files as (
  select file_path, entity, columns,
         list_transform(string_split(line, ','), lambda n: lower(regexp_replace(n, '^\s+|\s+$', '', 'g'))) as names
  from landing_lines join declared on regexp_full_match(file_path, 'landing/' || entity || '/[^/]+\.csv')
  where line_no = 1
), parsed as (
  select file_path, line_no, entity, columns, names,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: nullif(case when f[1] = '"' then replace(f[2:-2], '""', '"') else f end, '')) as found
  from landing_lines join files using (file_path)
  where line_no > 1 and regexp_replace(line, '^\s+|\s+$', '', 'g') <> '' and names <> columns and list_sort(names) = list_sort(columns)
)
select file_path, line_no, entity, list_transform(columns, lambda c: found[list_position(names, c)]) as fields
from parsed
