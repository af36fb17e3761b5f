-- Non-temporal account properties cast to their declared types, with the failed ones listed.
with c as (
  select acct_key, age, tier, active, balance, score, nick,
    case when age between -128 and 127 then age::tinyint end as c_age,
    case when tier between -32768 and 32767 then tier::smallint end as c_tier,
    case when lower(active) = 'true' then true when lower(active) = 'false' then false end as c_active,
    case when regexp_full_match(balance, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') then try_cast(balance as double) end as c_balance,
    score::float as c_score,
    case when strlen(nick) <= 16 then nick end as c_nick
  from account_rows
)
select acct_key, c_age as age, c_tier as tier, c_active as active, c_balance as balance, c_score as score,
       c_nick as nick,
       list_filter([case when active is not null and c_active is null then 'active' end, case when age is not null and c_age is null then 'age' end, case when balance is not null and c_balance is null then 'balance' end, case when nick is not null and c_nick is null then 'nick' end, case when score is not null and c_score is null then 'score' end, case when tier is not null and c_tier is null then 'tier' end], lambda x: x is not null) as failed
from c
