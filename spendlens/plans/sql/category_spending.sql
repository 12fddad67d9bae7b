-- @ledger
SELECT category, sum(debit) AS total_spending FROM spending GROUP BY 1 ORDER BY 2, 1
