select 999 + row_number() over (order by order_id nulls last, created nulls last, payment_id nulls last) as new_payment_id,
       payment_id, order_id
from raw_payments
