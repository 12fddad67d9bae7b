-- @ledger
WITH a AS (SELECT allocation, sum(debit) AS spent FROM spending GROUP BY 1),
t AS (SELECT sum(spent) AS total FROM a),
b AS (SELECT position, allocation, budget_pct FROM budget_targets WHERE rule_set = 'base'),
v AS (
  SELECT b.position, b.allocation, coalesce(a.spent, 0) AS spent, t.total, b.budget_pct AS target_pct,
         100.0 * CAST(coalesce(a.spent, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS actual_pct
  FROM b CROSS JOIN t LEFT JOIN a ON a.allocation = b.allocation
  WHERE t.total IS NOT NULL
)
SELECT position, allocation, spent,
  target_pct / 100.0 * CAST(total AS DOUBLE) AS budget_amount,
  target_pct, actual_pct, actual_pct - target_pct AS variance_pct,
  CASE WHEN abs(100 * spent - CAST(target_pct AS DECIMAL(9,6)) * total) <= 2 * total THEN 'on_target'
       WHEN 100 * spent > CAST(target_pct AS DECIMAL(9,6)) * total THEN 'over'
       ELSE 'under' END AS status,
  least(greatest(actual_pct, 0.0), 100.0) AS progress_pct,
  100 * spent > CAST(target_pct AS DECIMAL(9,6)) * total AS exceeds_target
FROM v ORDER BY position
