-- @ledger
WITH f AS (
  SELECT account_key,
    coalesce(sum(debit) FILTER (WHERE txn_type = 'Debit' AND category <> 'Transfer'), 0) AS total_spending,
    coalesce(sum(credit) FILTER (WHERE txn_type = 'Credit'), 0) AS total_income,
    coalesce(sum(credit) FILTER (WHERE txn_type = 'Credit'), 0) - coalesce(sum(debit), 0) AS net_cash_flow,
    coalesce(CAST(sum(debit) FILTER (WHERE txn_type = 'Debit' AND category <> 'Transfer') AS DOUBLE)
             / nullif(count(*) FILTER (WHERE txn_type = 'Debit' AND category <> 'Transfer'), 0), 0) AS avg_spending,
    count(*) FILTER (WHERE txn_type = 'Debit' AND category <> 'Transfer') AS spending_count
  FROM ledger GROUP BY account_key
),
r AS (
  SELECT account_key, merchant, sum(debit) AS total_amount FROM spending GROUP BY 1, 2
  HAVING count(*) >= 3 AND sum(debit) <= 50 * count(*)
),
s AS (SELECT account_key, sum(total_amount) AS potential_savings FROM r GROUP BY 1)
SELECT f.*, coalesce(s.potential_savings, 0) AS potential_savings
FROM f LEFT JOIN s USING (account_key)
