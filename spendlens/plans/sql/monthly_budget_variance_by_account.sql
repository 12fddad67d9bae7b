-- @ledger
WITH m AS (SELECT *, CAST(date_trunc('month', txn_ts) AS DATE) AS month FROM spending),
a AS (SELECT account_key, month, allocation, sum(debit) AS spent FROM m GROUP BY 1, 2, 3),
t AS (SELECT account_key, month, sum(spent) AS total FROM a GROUP BY 1, 2),
b AS (SELECT position, allocation, budget_pct FROM budget_targets WHERE rule_set = 'base'),
v AS (
  SELECT t.account_key, t.month, b.position, b.allocation, coalesce(a.spent, 0) AS spent, t.total,
         b.budget_pct AS target_pct,
         100.0 * CAST(coalesce(a.spent, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS actual_pct
  FROM t CROSS JOIN b
  LEFT JOIN a ON a.account_key = t.account_key AND a.month = t.month AND a.allocation = b.allocation
)
SELECT account_key, month, position, allocation, spent,
  target_pct / 100.0 * CAST(total AS DOUBLE) AS budget_amount,
  target_pct, actual_pct, actual_pct - target_pct AS variance_pct,
  CASE WHEN abs(100 * spent - CAST(target_pct AS DECIMAL(9,6)) * total) <= 2 * total THEN 'on_target'
       WHEN 100 * spent > CAST(target_pct AS DECIMAL(9,6)) * total THEN 'over'
       ELSE 'under' END AS status,
  least(greatest(actual_pct, 0.0), 100.0) AS progress_pct,
  100 * spent > CAST(target_pct AS DECIMAL(9,6)) * total AS exceeds_target
FROM v
