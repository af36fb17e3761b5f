-- Triangles through each vertex of the simple undirected follow graph.
with e as (
  select try_cast(src_key as bigint) as src, try_cast(dst_key as bigint) as dst, weight
  from follow_rows
  where regexp_full_match(src_key, '-?[0-9]+') and regexp_full_match(dst_key, '-?[0-9]+')
    and try_cast(src_key as bigint) is not null and try_cast(dst_key as bigint) is not null
),
u as (select distinct least(src, dst) as a, greatest(src, dst) as b from e where src <> dst),
v as (select src as id from e union select dst from e),
t as (select u1.a, u1.b, u2.b as c from u u1 join u u2 on u1.b = u2.a join u u3 on u3.a = u1.a and u3.b = u2.b),
per as (select id, count(*) as n from (select a as id from t union all select b from t union all select c from t) group by id)
select v.id, coalesce(per.n, 0)::bigint as triangles from v left join per on v.id = per.id
