select 'raw_customers' as table_name, customer_id as key_value, count(*) as copies,
       count(distinct (customer_id, first_name, last_name)) = 1 as identical
from raw_customers where customer_id is not null group by customer_id having count(*) > 1
union all
select 'raw_orders', order_id, count(*),
       count(distinct (order_id, customer_id, order_date, order_status)) = 1
from raw_orders where order_id is not null group by order_id having count(*) > 1
union all
select 'raw_payments', payment_id, count(*),
       count(distinct (payment_id, order_id, payment_method, payment_status, payment_amount, created)) = 1
from raw_payments where payment_id is not null group by payment_id having count(*) > 1
