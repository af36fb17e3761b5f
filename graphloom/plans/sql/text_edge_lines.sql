-- Edges from tab-separated lines, weight from field 2.
with l as (select line, str_split(line, chr(9)) as f from edge_lines where line <> '' and not starts_with(line, '#'))
select try_cast(trim(f[1]) as bigint) as src, try_cast(trim(f[2]) as bigint) as dst, try_cast(trim(f[3]) as double) as weight
from l
where len(f) >= 3
  and regexp_full_match(trim(f[1]), '-?[0-9]+') and try_cast(trim(f[1]) as bigint) is not null
  and regexp_full_match(trim(f[2]), '-?[0-9]+') and try_cast(trim(f[2]) as bigint) is not null
  and regexp_full_match(trim(f[3]), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
