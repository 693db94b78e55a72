select o.order_id, o.customer_id, o.order_date, o.order_status
from raw_orders o
where not exists (select 1 from raw_customers c where c.customer_id = o.customer_id)
