-- The account vertex label: valid key, every non-null property converts, one row per id.
with ar as (
  select *, case when regexp_full_match(acct_key, '-?[0-9]+') then try_cast(acct_key as bigint) end as id
  from account_rows
),
ac as (
  select ar.*,
    case when strlen(nick) <= 16 then nick end as c_nick,
    case when age between -128 and 127 then age::tinyint end as c_age,
    case when regexp_full_match(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') and try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) as integer) between 1 and 12 and try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) as integer) between 1 and day(last_day(make_date(try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) as integer), try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) as integer), 1))) then make_date(try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) as integer), try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) as integer), try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) as integer)) end as c_born,
    case when regexp_full_match(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?') and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer) between 1 and 12 and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer) between 1 and day(last_day(make_date(try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer), 1))) and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 4) as integer) < 24 and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5) as integer) < 60 and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 6) as integer) < 60 and coalesce(try_cast(nullif(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 8), '') as bigint), 0) <= 999999 then make_timestamp(try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 4) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 6) as integer)) + to_microseconds(coalesce(try_cast(nullif(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 8), '') as bigint), 0)) end as c_last_login,
    case when regexp_full_match(signup_ts, '-?[0-9]+') then try_cast(signup_ts as bigint)
         else epoch(case when regexp_full_match(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?') and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer) between 1 and 12 and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer) between 1 and day(last_day(make_date(try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer), 1))) and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 4) as integer) < 24 and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5) as integer) < 60 and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 6) as integer) < 60 and coalesce(try_cast(nullif(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 8), '') as bigint), 0) <= 999999 then make_timestamp(try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 4) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 6) as integer)) + to_microseconds(coalesce(try_cast(nullif(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 8), '') as bigint), 0)) end)::bigint end as c_signup,
    case when lower(active) = 'true' then true when lower(active) = 'false' then false end as c_active,
    case when regexp_full_match(balance, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') then try_cast(balance as double) end as c_balance,
    score::float as c_score,
    case when regexp_full_match(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?') and try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer) < 24 and try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer) < 60 and try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer) < 60 and coalesce(try_cast(nullif(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5), '') as bigint), 0) <= 999999 then lpad(try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer)::varchar, 2, '0') || ':' || lpad(try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer)::varchar, 2, '0') || ':' || lpad(try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer)::varchar, 2, '0') || '.' || lpad(coalesce(try_cast(nullif(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5), '') as bigint), 0)::varchar, 6, '0') end as c_wake_at,
    case when tier between -32768 and 32767 then tier::smallint end as c_tier
  from ar
),
ok as (
  select * from ac
  where id is not null
    and not (nick is not null and c_nick is null)
    and not (age is not null and c_age is null)
    and not (born is not null and c_born is null)
    and not (last_login is not null and c_last_login is null)
    and not (signup_ts is not null and c_signup is null)
    and not (active is not null and c_active is null)
    and not (balance is not null and c_balance is null)
    and not (wake_at is not null and c_wake_at is null)
    and not (tier is not null and c_tier is null)
),
al as (
  select id, name, c_nick as nick, c_age as age, c_born as born, c_last_login as last_login, c_signup as signup,
         c_active as active, c_balance as balance, c_score as score, city, c_wake_at as wake_at, c_tier as tier
  from (
    select *, row_number() over (
      partition by id
      order by updated_at desc nulls last, acct_key desc nulls last, name desc nulls last, nick desc nulls last,
               age::varchar desc nulls last, born desc nulls last, last_login desc nulls last,
               signup_ts desc nulls last, active desc nulls last, balance desc nulls last,
               score::varchar desc nulls last, city desc nulls last, wake_at desc nulls last,
               tier::varchar desc nulls last, ds desc nulls last) as rn
    from ok
  ) where rn = 1
)
select * from al
