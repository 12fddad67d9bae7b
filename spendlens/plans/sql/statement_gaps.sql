-- @ledger
WITH span AS (
  SELECT date_trunc('month', min(txn_ts)) AS lo, date_trunc('month', max(txn_ts)) AS hi FROM ledger
),
due AS (
  SELECT DISTINCT a.account_key, CAST(m.month AS DATE) AS month
  FROM accounts a, span s, generate_series(s.lo, s.hi, INTERVAL 1 MONTH) AS m(month)
  WHERE m.month >= date_trunc('month', a.opened_on)
    AND (a.closed_on IS NULL OR m.month <= date_trunc('month', a.closed_on))
),
missing AS (
  SELECT d.*, date_diff('month', DATE '1970-01-01', d.month)
              - row_number() OVER (PARTITION BY d.account_key ORDER BY d.month) AS run
  FROM due d
  WHERE NOT EXISTS (SELECT 1 FROM ledger l
                    WHERE l.account_key = d.account_key AND CAST(date_trunc('month', l.txn_ts) AS DATE) = d.month)
)
SELECT account_key, min(month) AS first_month, max(month) AS last_month, count(*) AS months
FROM missing GROUP BY account_key, run
