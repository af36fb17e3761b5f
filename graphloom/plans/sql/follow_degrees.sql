-- In, out and total degree of every vertex of the follow graph; every edge row counts.
with e as (
  select try_cast(src_key as bigint) as src, try_cast(dst_key as bigint) as dst, weight
  from follow_rows
  where regexp_full_match(src_key, '-?[0-9]+') and regexp_full_match(dst_key, '-?[0-9]+')
    and try_cast(src_key as bigint) is not null and try_cast(dst_key as bigint) is not null
),
ends as (
  select src as id, 0 as i, 1 as o from e
  union all
  select dst as id, 1 as i, 0 as o from e
)
select id, cast(sum(i) + sum(o) as bigint) as degree, cast(sum(i) as bigint) as in_degree,
       cast(sum(o) as bigint) as out_degree
from ends group by id
