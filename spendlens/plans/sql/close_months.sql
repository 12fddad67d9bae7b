-- @ledger
WITH spent AS (
  SELECT account_key, CAST(date_trunc('month', txn_ts) AS DATE) AS month, debit, landed_at,
         coalesce(landed_at < date_trunc('month', txn_ts) + INTERVAL 1 MONTH + INTERVAL 9 DAY, false) AS on_time
  FROM labelled
  WHERE txn_ts IS NOT NULL AND txn_type = 'Debit' AND category <> 'Transfer'
)
SELECT account_key, month,
       CAST(sum(CASE WHEN on_time THEN debit ELSE 0 END) AS DECIMAL(28,2)) AS published,
       CAST(sum(debit) AS DECIMAL(28,2)) AS current,
       count(*) FILTER (WHERE NOT on_time) AS late_rows,
       max(landed_at) AS last_landed
FROM spent GROUP BY account_key, month
