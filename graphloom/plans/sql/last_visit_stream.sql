-- Each account's latest check-in, ties to the greatest check-in id.
select acct_id as id, place_key, lat, lng, "at"
from (
  select *, row_number() over (partition by acct_id order by "at" desc, checkin_id desc) as n
  from place_checkins where acct_id is not null
) where n = 1
