-- @ledger
WITH c AS (SELECT account_key, category, sum(debit) AS total_spending FROM spending GROUP BY 1, 2)
SELECT account_key, category, total_spending,
       100.0 * CAST(total_spending AS DOUBLE)
         / CAST(sum(total_spending) OVER (PARTITION BY account_key) AS DOUBLE) AS share_pct
FROM c
