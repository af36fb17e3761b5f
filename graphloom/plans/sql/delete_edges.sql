-- Loaded follow edges without the deleted keys.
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
k as (select src, dst, coalesce(rank, 0) as rank from graph_changes
      where op = 'delete' and target = 'follow' and src is not null and dst is not null)
select src, dst, rank, strength from fl
where not exists (select 1 from k where k.src = fl.src and k.dst = fl.dst and k.rank = fl.rank)
