-- Shard (unsigned id mod 10) + 1 of every distinct valid account id.
with ids as (
  select distinct try_cast(acct_key as bigint) as id from account_rows
  where regexp_full_match(acct_key, '-?[0-9]+') and try_cast(acct_key as bigint) is not null
)
select id, cast(((id::hugeint + 18446744073709551616) % 18446744073709551616) % 10 + 1 as integer) as shard from ids
