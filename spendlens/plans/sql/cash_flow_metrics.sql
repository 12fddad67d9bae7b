-- @ledger
SELECT
  coalesce(sum(debit) FILTER (WHERE txn_type = 'Debit' AND category <> 'Transfer'), 0) AS total_spending,
  coalesce(sum(credit) FILTER (WHERE txn_type = 'Credit'), 0) AS total_income,
  coalesce(sum(credit) FILTER (WHERE txn_type = 'Credit'), 0) - coalesce(sum(debit), 0) AS net_cash_flow,
  coalesce(CAST(sum(debit) FILTER (WHERE txn_type = 'Debit' AND category <> 'Transfer') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE txn_type = 'Debit' AND category <> 'Transfer'), 0), 0) AS avg_spending,
  count(*) FILTER (WHERE txn_type = 'Debit' AND category <> 'Transfer') AS spending_count
FROM ledger
