-- @ledger
WITH a AS (SELECT allocation, sum(debit) AS spent FROM spending GROUP BY 1)
SELECT allocation, spent, sum(spent) OVER () AS total_spending FROM a
