-- Rows each configured source yields.
select 'account' as label, count(*)::bigint as source_rows from account_rows
union all select 'follow', count(*) from follow_rows
union all select 'payment', count(*) from payment_rows
