with parents as (
  select customer_id, row_number() over (order by customer_id) - 1 as idx
  from (select distinct customer_id from raw_customers where customer_id is not null)
), p as (select count(*) as n from parents),
o as (select range as order_id from range(1, 1001))
select o.order_id, parents.customer_id,
       to_timestamp(epoch(timestamptz '2027-01-01 00:00:00+00') - (('0x' || substr(md5(concat_ws('|', '0', (o.order_id)::varchar, 'date')), 1, 15))::bigint) % 31536001) as order_date,
       ['NEW', 'SHIPPED', 'DELIVERED', 'CANCELLED'][(('0x' || substr(md5(concat_ws('|', '0', (o.order_id)::varchar, 'status')), 1, 15))::bigint) % 4 + 1] as order_status
from o, p join parents on parents.idx = (('0x' || substr(md5(concat_ws('|', '0', (o.order_id)::varchar, 'customer')), 1, 15))::bigint) % p.n
