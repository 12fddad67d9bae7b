-- @ledger
WITH r AS (
  SELECT merchant, sum(debit) AS total_amount FROM spending GROUP BY merchant
  HAVING count(*) >= 3 AND sum(debit) <= 50 * count(*)
)
SELECT coalesce(sum(total_amount), 0) AS potential_savings FROM r
