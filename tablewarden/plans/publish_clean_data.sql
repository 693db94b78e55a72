with customers as (
  select customer_id as record_key, count(*) as row_count,
         case when customer_id is null then 'NULL_KEY' when count(distinct c) > 1 then 'KEY_CONFLICT' else 'PUBLISHED' end as outcome
  from raw_customers c group by customer_id
), orders as (
  select order_id as record_key, count(*) as row_count,
         case when order_id is null then 'NULL_KEY' when count(distinct o) > 1 then 'KEY_CONFLICT'
              when coalesce(bool_or(customer_id in (select record_key from customers where outcome = 'PUBLISHED')), false) then 'PUBLISHED'
              else 'ORPHAN' end as outcome
  from raw_orders o group by order_id
), payments as (
  select payment_id as record_key, count(*) as row_count,
         case when payment_id is null then 'NULL_KEY' when count(distinct p) > 1 then 'KEY_CONFLICT'
              when coalesce(bool_or(order_id in (select record_key from orders where outcome = 'PUBLISHED')), false) then 'PUBLISHED'
              else 'ORPHAN' end as outcome
  from raw_payments p group by payment_id
)
select 'customers' as entity, * from customers
union all select 'orders', * from orders
union all select 'payments', * from payments
