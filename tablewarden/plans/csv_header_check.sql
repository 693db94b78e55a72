with f as (
  select file_path,
         max(case when line_no = 1 then line end) as header,
         count(*) filter (where line_no > 1 and regexp_replace(line, '^\s+|\s+$', '', 'g') <> '') as data_lines
  from landing_lines group by file_path
)
select file_path,
       regexp_extract(file_path, '^landing/([^/]+)/', 1) as entity,
       regexp_matches(file_path, '^landing/[^/]+/[^/]+\.csv$') as matched,
       coalesce(array_to_string(list_transform(string_split(header, ','), lambda n: lower(regexp_replace(n, '^\s+|\s+$', '', 'g'))), ',')
         = case regexp_extract(file_path, '^landing/([^/]+)/', 1)
             when 'customers' then 'customer_id,first_name,last_name'
             when 'orders' then 'order_id,customer_id,order_date,order_status'
             when 'payments' then 'payment_id,order_id,payment_method,payment_status,payment_amount,created' end, false) as header_ok,
       data_lines
from f
