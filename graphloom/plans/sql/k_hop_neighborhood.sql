-- Vertices within 2 undirected hops of the five most-followed vertices.
with recursive e as (
  select try_cast(src_key as bigint) as src, try_cast(dst_key as bigint) as dst, weight
  from follow_rows
  where regexp_full_match(src_key, '-?[0-9]+') and regexp_full_match(dst_key, '-?[0-9]+')
    and try_cast(src_key as bigint) is not null and try_cast(dst_key as bigint) is not null
),
adj as (select distinct src as a, dst as b from e where src <> dst union select distinct dst, src from e where src <> dst),
seeds as (select dst as id from e group by dst order by count(*) desc, dst asc limit 5),
walk(source, id, hops) as (
  select id, id, 0 from seeds
  union
  select w.source, adj.b, w.hops + 1 from walk w join adj on adj.a = w.id where w.hops < 2
)
select source, id, min(hops)::integer as hops from walk group by source, id
