with p as (
  select distinct * from raw_payments where order_id is not null
), agg as (
  select order_id, count(*) as events,
         (list(payment_status order by payment_id asc, payment_status asc nulls first))[1] as first_status,
         (list(payment_status order by payment_id desc, payment_status desc nulls last))[1] as last_status,
         count(distinct payment_method) as methods,
         bool_or(payment_status is null or payment_status not in ('PENDING', 'FAILED', 'SUCCESS')
                 or payment_method is null or payment_method not in ('CREDIT_CARD', 'PAYPAL', 'WIRE')
                 or payment_amount is null or payment_amount < 1.00 or payment_amount > 500.00) as bad_value
  from p group by order_id
), od as (
  select distinct order_id, order_date from raw_orders where order_id is not null
), t as (
  select p.order_id,
         bool_or(not coalesce(epoch_us(p.created) - epoch_us(od.order_date) between 60000000 and 600000000, false)) as bad_time
  from p left join od using (order_id)
  group by p.order_id
), rules as (
  select agg.order_id, agg.events, r.rule
  from agg join t using (order_id),
  lateral (select unnest([
      case when agg.events > 2 then 'TOO_MANY' end,
      case when agg.events = 2 and coalesce(agg.first_status <> 'PENDING', true) then 'NO_PENDING_FIRST' end,
      case when coalesce(agg.last_status = 'PENDING', false) then 'FINAL_PENDING' end,
      case when agg.methods > 1 then 'MIXED_METHOD' end,
      case when agg.bad_value then 'BAD_VALUE' end,
      case when t.bad_time then 'BAD_TIME' end]) as rule) r
)
select order_id, rule, events from rules where rule is not null
