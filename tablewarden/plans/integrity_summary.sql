select (select count(*) from raw_orders) as orders,
       (select count(*) from raw_orders o
         where not exists (select 1 from raw_customers c where c.customer_id = o.customer_id)) as orphan_orders,
       (select count(*) from raw_payments) as payments,
       (select count(*) from raw_payments p
         where not exists (select 1 from raw_orders o where o.order_id = p.order_id)) as orphan_payments
