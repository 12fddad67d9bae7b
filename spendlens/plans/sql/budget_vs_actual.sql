-- @ledger
WITH a AS (SELECT allocation, sum(debit) AS spent FROM spending GROUP BY 1),
t AS (SELECT sum(spent) AS total FROM a),
b AS (SELECT position, allocation, budget_pct FROM budget_targets WHERE rule_set = 'base')
SELECT b.position, b.allocation, b.budget_pct AS target_pct, coalesce(a.spent, 0) AS spent,
       100.0 * CAST(coalesce(a.spent, 0) AS DOUBLE) / CAST(t.total AS DOUBLE) AS actual_pct
FROM b CROSS JOIN t LEFT JOIN a ON a.allocation = b.allocation
WHERE t.total IS NOT NULL
ORDER BY b.position
