with wanted as (
  select c.full_name, c.ordinal, c.column_name, c.data_type,
         regexp_matches(lower(c.data_type), '^(tinyint|smallint|int|integer|bigint|float|real|double|decimal|dec|numeric)\b') as numeric_type
  from catalog_columns c join catalog_tables t using (full_name)
  where not t.is_temporary and (c.comment is null or regexp_full_match(c.comment, '\s*'))
), counted as (
  select w.full_name, w.ordinal, s.value, count(*) as n,
         case when not numeric_type then 0::decimal(36,18)
              when regexp_full_match(s.value, '-?[0-9]{1,18}(\.[0-9]{1,18})?') then try_cast(s.value as decimal(36,18)) end as number
  from wanted w join column_samples s using (full_name, column_name) group by all
), totals as (
  select full_name, ordinal, sum(n)::bigint as sampled, coalesce(sum(n) filter (value is not null), 0)::bigint as non_null,
         count(value) as distinct_values,
         first(value order by number, value) filter (value is not null and number is not null) as min_value,
         first(value order by number desc, value desc) filter (value is not null and number is not null) as max_value,
         list(value order by n desc, value) filter (value is not null) as ranked
  from counted group by all
)
select full_name, ordinal, column_name, data_type, coalesce(sampled, 0) as sampled, coalesce(non_null, 0) as non_null,
       coalesce(distinct_values, 0) as distinct_values, min_value, max_value, coalesce(ranked[1:5], []) as examples
from wanted left join totals using (full_name, ordinal)
