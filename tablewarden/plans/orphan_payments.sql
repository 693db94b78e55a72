select p.payment_id, p.order_id, p.payment_method, p.payment_status, p.payment_amount, p.created
from raw_payments p
where not exists (select 1 from raw_orders o where o.order_id = p.order_id)
