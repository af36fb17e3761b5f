-- Follow edges after the update changes: per property the last change listing it wins.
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
),
ch as (
  select src, dst, coalesce(rank, 0) as rank, strength, note, fields, changed_at, change_id
  from graph_changes where op = 'update' and target = 'follow' and src is not null and dst is not null
),
per as (
  select src, dst, rank,
    count(*) filter (where list_contains(fields, 'strength')) > 0 as has_strength,
    first(strength order by changed_at desc, change_id desc) filter (where list_contains(fields, 'strength')) as new_strength,
    count(*) filter (where list_contains(fields, 'note')) > 0 as has_note,
    first(note order by changed_at desc, change_id desc) filter (where list_contains(fields, 'note')) as new_note
  from ch group by src, dst, rank
)
select fl.src, fl.dst, fl.rank,
  case when coalesce(per.has_strength, false) then per.new_strength else fl.strength end as strength,
  case when coalesce(per.has_note, false) then per.new_note else fl.note end as note,
  fl.since
from fl left join per on fl.src = per.src and fl.dst = per.dst and fl.rank = per.rank
