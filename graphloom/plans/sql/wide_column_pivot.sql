-- Newest value of each chosen qualifier of family p per row key.
select rowkey,
  first(value order by version desc, value desc nulls last) filter (where qualifier = 'name') as name,
  first(value order by version desc, value desc nulls last) filter (where qualifier = 'city') as city,
  first(value order by version desc, value desc nulls last) filter (where qualifier = 'age') as age,
  first(value order by version desc, value desc nulls last) filter (where qualifier = 'nick') as nick
from account_cells where family = 'p' group by rowkey
