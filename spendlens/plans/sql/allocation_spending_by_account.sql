-- @ledger
WITH a AS (SELECT account_key, allocation, sum(debit) AS spent FROM spending GROUP BY 1, 2)
SELECT account_key, allocation, spent, sum(spent) OVER (PARTITION BY account_key) AS total_spending FROM a
