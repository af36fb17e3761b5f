-- Payment rows as algorithm edges.
select payer_id as src, payee_id as dst, coalesce(amount, 1.0) as weight
from payment_rows where payer_id is not null and payee_id is not null
