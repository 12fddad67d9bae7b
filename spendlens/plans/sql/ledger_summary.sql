-- @ledger
SELECT count(*) AS rows,
       count(*) FILTER (WHERE txn_type = 'Debit' AND category <> 'Transfer') AS spending_rows,
       min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM ledger
