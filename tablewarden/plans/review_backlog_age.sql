with counted as (
  select record_id, decided_at, decision_id, upper(trim(decision)) as value
  from review_decisions
  where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')
), win as (
  select record_id, value from (
    select *, row_number() over (partition by record_id order by decided_at desc, decision_id desc) as rn
    from counted) where rn = 1
), state as (
  select a."timestamp", coalesce(w.value, a.status) as status
  from govern_actions a left join win w using (record_id)
), t as (select max("timestamp") as t from govern_actions)
select case when epoch_us(t.t) - epoch_us(s."timestamp") < 86400000000 then 'under_1d'
            when epoch_us(t.t) - epoch_us(s."timestamp") < 7 * 86400000000 then '1d_7d'
            when epoch_us(t.t) - epoch_us(s."timestamp") < 30 * 86400000000 then '7d_30d'
            else 'over_30d' end as bucket,
       count(*) as records, min(s."timestamp") as oldest
from state s, t
where s.status = 'GENERATED'
group by 1
