-- Payment weight touching each account; exact copies count once.
with p as (select distinct * from payment_rows where payer_id is not null and payee_id is not null)
select id, sum(w) as strength
from (select payer_id as id, coalesce(amount, 1.0) as w from p union all select payee_id, coalesce(amount, 1.0) from p)
group by id
