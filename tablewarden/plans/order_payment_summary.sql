with o as (
  select order_id, min(order_status) as order_status from raw_orders where order_id is not null group by order_id
), p as (
  select distinct * from raw_payments where order_id is not null
), agg as (
  select order_id, count(*) as events,
         (list(payment_status order by payment_id desc, payment_status desc nulls last))[1] as last_status,
         sum(case when payment_status = 'SUCCESS' then payment_amount end) as paid
  from p group by order_id
)
select o.order_id, o.order_status, coalesce(agg.events, 0) as events, agg.last_status,
       coalesce(agg.paid, 0)::decimal(20,2) as paid_amount
from o left join agg using (order_id)
