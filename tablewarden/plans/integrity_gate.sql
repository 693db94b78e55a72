with s as (
  select (select count(*) from raw_orders o
           where not exists (select 1 from raw_customers c where c.customer_id = o.customer_id)) as oo,
         (select count(*) from raw_payments p
           where not exists (select 1 from raw_orders o where o.order_id = p.order_id)) as op
)
select 'orders_customer' as check_name, oo as orphan_count, oo = 0 as passed from s
union all
select 'payments_order', op, op = 0 from s
