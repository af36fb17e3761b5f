-- Lines split on tabs, kept when they have two fields and do not start with #.
with l as (select str_split(line, chr(9)) as f from edge_lines where line <> '')
select trim(f[1]) as src, trim(f[2]) as dst, len(f)::integer as n_fields
from l where len(f) >= 2 and not starts_with(trim(f[1]), '#')
