select (row_number() over (order by order_id, customer_id nulls first, order_date nulls first, order_status nulls first))::int as sample_rank,
       order_id, customer_id, order_date, order_status
from (
  select o.* from raw_orders o
  where not exists (select 1 from raw_customers c where c.customer_id = o.customer_id)
  order by order_id, customer_id nulls first, order_date nulls first, order_status nulls first
  limit 20
)
