-- Date, datetime, timestamp and time text of account rows parsed.
with c as (
  select acct_key, born, last_login, signup_ts, wake_at,
    case when regexp_full_match(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') and try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) as integer) between 1 and 12 and try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) as integer) between 1 and day(last_day(make_date(try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) as integer), try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) as integer), 1))) then make_date(try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) as integer), try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) as integer), try_cast(regexp_extract(born, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) as integer)) end as c_born,
    case when regexp_full_match(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?') and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer) between 1 and 12 and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer) between 1 and day(last_day(make_date(try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer), 1))) and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 4) as integer) < 24 and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5) as integer) < 60 and try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 6) as integer) < 60 and coalesce(try_cast(nullif(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 8), '') as bigint), 0) <= 999999 then make_timestamp(try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 4) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5) as integer), try_cast(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 6) as integer)) + to_microseconds(coalesce(try_cast(nullif(regexp_extract(last_login, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 8), '') as bigint), 0)) end as c_last_login,
    case when regexp_full_match(signup_ts, '-?[0-9]+') then try_cast(signup_ts as bigint)
         else epoch(case when regexp_full_match(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?') and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer) between 1 and 12 and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer) between 1 and day(last_day(make_date(try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer), 1))) and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 4) as integer) < 24 and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5) as integer) < 60 and try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 6) as integer) < 60 and coalesce(try_cast(nullif(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 8), '') as bigint), 0) <= 999999 then make_timestamp(try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 4) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5) as integer), try_cast(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 6) as integer)) + to_microseconds(coalesce(try_cast(nullif(regexp_extract(signup_ts, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 8), '') as bigint), 0)) end)::bigint end as c_signup,
    case when regexp_full_match(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?') and try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer) < 24 and try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer) < 60 and try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer) < 60 and coalesce(try_cast(nullif(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5), '') as bigint), 0) <= 999999 then lpad(try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 1) as integer)::varchar, 2, '0') || ':' || lpad(try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 2) as integer)::varchar, 2, '0') || ':' || lpad(try_cast(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 3) as integer)::varchar, 2, '0') || '.' || lpad(coalesce(try_cast(nullif(regexp_extract(wake_at, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,9}))?', 5), '') as bigint), 0)::varchar, 6, '0') end as c_wake_at
  from account_rows
)
select acct_key, c_born as born, c_last_login as last_login, c_signup as signup, c_wake_at as wake_at,
       list_filter([case when born is not null and c_born is null then 'born' end, case when last_login is not null and c_last_login is null then 'last_login' end, case when signup_ts is not null and c_signup is null then 'signup' end, case when wake_at is not null and c_wake_at is null then 'wake_at' end], lambda x: x is not null) as failed
from c
