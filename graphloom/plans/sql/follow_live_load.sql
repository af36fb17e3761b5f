-- Follow edges from the bulk rows and the messages together, the newest version of each key.
with versions as (
  select try_cast(src_key as bigint) as src, try_cast(dst_key as bigint) as dst, rank, weight as strength, note,
         created_at as since, ingested_at as seen, 0 as from_message, created_at as o1, weight as o2, note as o3, 0 as part, 0 as pos
  from follow_rows
  where regexp_full_match(src_key, '-?[0-9]+') and regexp_full_match(dst_key, '-?[0-9]+') and rank is not null
  union all
  select try_cast(m->>'src' as bigint), try_cast(m->>'dst' as bigint), try_cast(m->>'rank' as bigint),
         try_cast(m->>'weight' as double), m->>'note', try_cast(m->>'created_at' as timestamp), "timestamp", 1, null, null, null,
         "partition", "offset"
  from (
    select *, try_cast(decode("value") as json) as m from follow_feed
    where topic = 'graph.follow' and json_valid(decode("value"))
  )
  where regexp_full_match(m->>'src', '-?[0-9]+') and regexp_full_match(m->>'dst', '-?[0-9]+')
)
select src, dst, rank, strength, note, since
from (
  select *, row_number() over (
    partition by src, dst, rank
    order by seen desc, from_message desc, part desc, pos desc, o1 desc nulls last, o2 desc nulls last, o3 desc nulls last) as n
  from versions where src is not null and dst is not null and rank is not null
) where n = 1
