with o as (
  select order_id, min(order_date) as order_date from raw_orders where order_id is not null group by order_id
), d as (
  select order_id, order_date,
         case when 1 + (('0x' || substr(md5(concat_ws('|', '0', (order_id)::varchar, 'n')), 1, 15))::bigint) % 3 = 1 then 1 else 2 end as ev,
         ['CREDIT_CARD', 'PAYPAL', 'WIRE'][(('0x' || substr(md5(concat_ws('|', '0', (order_id)::varchar, 'method')), 1, 15))::bigint) % 3 + 1] as payment_method
  from o
), e as (
  select d.*, s.seq, d.order_id::varchar || '|' || s.seq::varchar as k
  from d join (select unnest([1, 2]) as seq) s on s.seq <= d.ev
)
select 999 + row_number() over (order by order_id, seq) as payment_id, order_id, payment_method,
       case when ev = 2 and seq = 1 then 'PENDING' else ['FAILED', 'SUCCESS'][(('0x' || substr(md5(concat_ws('|', '0', (k)::varchar, 'final')), 1, 15))::bigint) % 2 + 1] end as payment_status,
       ((100 + (('0x' || substr(md5(concat_ws('|', '0', (k)::varchar, 'amount')), 1, 15))::bigint) % 49901) / 100)::decimal(10,2) as payment_amount,
       order_date + (1 + (('0x' || substr(md5(concat_ws('|', '0', (k)::varchar, 'minutes')), 1, 15))::bigint) % 10) * interval 1 minute as created
from e
