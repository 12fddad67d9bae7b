-- @ledger
SELECT CAST(txn_ts AS DATE) AS day, sum(debit) AS total_spending FROM spending GROUP BY 1 ORDER BY 1
