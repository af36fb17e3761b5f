-- Fixed-round PageRank (10 rounds, reset 0.15) of the follow graph, scaled to sum to the vertex count.
with e as (
  select try_cast(src_key as bigint) as src, try_cast(dst_key as bigint) as dst, weight
  from follow_rows
  where regexp_full_match(src_key, '-?[0-9]+') and regexp_full_match(dst_key, '-?[0-9]+')
    and try_cast(src_key as bigint) is not null and try_cast(dst_key as bigint) is not null
),
v as (select src as id from e union select dst from e),
od as (select src, count(*) as outdeg from e group by src),
links as (
  select m.src, m.dst, m.mult::double / od.outdeg as share
  from (select src, dst, count(*) as mult from e group by src, dst) m join od on m.src = od.src
),
r0 as (select id, 1.0::double as pr from v),
r1 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r0 r on l.src = r.id group by l.dst) c on v.id = c.id
),
r2 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r1 r on l.src = r.id group by l.dst) c on v.id = c.id
),
r3 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r2 r on l.src = r.id group by l.dst) c on v.id = c.id
),
r4 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r3 r on l.src = r.id group by l.dst) c on v.id = c.id
),
r5 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r4 r on l.src = r.id group by l.dst) c on v.id = c.id
),
r6 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r5 r on l.src = r.id group by l.dst) c on v.id = c.id
),
r7 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r6 r on l.src = r.id group by l.dst) c on v.id = c.id
),
r8 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r7 r on l.src = r.id group by l.dst) c on v.id = c.id
),
r9 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r8 r on l.src = r.id group by l.dst) c on v.id = c.id
),
r10 as (
  select v.id, 0.15 + 0.85 * coalesce(c.s, 0.0) as pr
  from v left join (select l.dst as id, sum(l.share * r.pr) as s
                    from links l join r9 r on l.src = r.id group by l.dst) c on v.id = c.id
)
select id, pr * (select count(*) from v) / (select sum(pr) from r10) as pagerank
from r10
