-- Key verdict of every account source row.
select acct_key,
  coalesce(regexp_full_match(acct_key, '-?[0-9]+') and try_cast(acct_key as bigint) is not null, false) as valid,
  case when regexp_full_match(acct_key, '-?[0-9]+') then try_cast(acct_key as bigint) end as id,
  case when acct_key is null then 'null key'
       when not regexp_full_match(acct_key, '-?[0-9]+') then 'not numeric'
       when try_cast(acct_key as bigint) is null then 'out of range' end as reason
from account_rows
