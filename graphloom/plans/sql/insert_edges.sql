-- Follow edges after the insert changes: the latest change per key replaces the whole row.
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
  select src, dst, coalesce(rank, 0) as rank, strength, note,
         row_number() over (partition by src, dst, coalesce(rank, 0) order by changed_at desc, change_id desc) as rn
  from graph_changes where op = 'insert' and target = 'follow' and src is not null and dst is not null
),
latest as (select * from ch where rn = 1)
select src, dst, rank, strength, note, since from fl
where not exists (select 1 from latest l where l.src = fl.src and l.dst = fl.dst and l.rank = fl.rank)
union all
select src, dst, rank, strength, note, null::timestamp as since from latest
