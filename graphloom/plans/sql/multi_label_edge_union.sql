-- Follow and payment edges with their own weights.
with e as (
  select try_cast(src_key as bigint) as src, try_cast(dst_key as bigint) as dst, weight
  from follow_rows
  where regexp_full_match(src_key, '-?[0-9]+') and regexp_full_match(dst_key, '-?[0-9]+')
    and try_cast(src_key as bigint) is not null and try_cast(dst_key as bigint) is not null
)
select src, dst, coalesce(weight, 1.0) as weight, 'follow' as label from e
union all
select payer_id, payee_id, coalesce(amount, 1.0), 'payment' from payment_rows
where payer_id is not null and payee_id is not null
