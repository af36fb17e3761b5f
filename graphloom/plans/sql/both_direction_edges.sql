-- Each loaded follow edge under its source shard (out) and target shard (in).
with fr as (
  select *, try_cast(src_key as bigint) as s, try_cast(dst_key as bigint) as d
  from follow_rows
  where regexp_full_match(src_key, '-?[0-9]+') and regexp_full_match(dst_key, '-?[0-9]+')
),
fl as (
  select s as src, d as dst, rank, weight as strength, note, created_at as since
  from (
    select *, row_number() over (
      partition by s, d, rank
      order by ingested_at desc nulls last, created_at desc nulls last, weight desc nulls last,
               note desc nulls last, src_key desc nulls last, dst_key desc nulls last) as rn
    from fr where s is not null and d is not null and rank is not null
  ) where rn = 1
)
select src, dst, rank, 'out' as direction,
       cast(((src::hugeint + 18446744073709551616) % 18446744073709551616) % 10 + 1 as integer) as shard, strength from fl
union all
select src, dst, rank, 'in',
       cast(((dst::hugeint + 18446744073709551616) % 18446744073709551616) % 10 + 1 as integer), strength from fl
