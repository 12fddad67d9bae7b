-- @ledger
WITH c AS (SELECT category, sum(debit) AS total_spending FROM spending GROUP BY 1)
SELECT category, total_spending,
       100.0 * CAST(total_spending AS DOUBLE) / CAST(sum(total_spending) OVER () AS DOUBLE) AS share_pct
FROM c ORDER BY total_spending, category
