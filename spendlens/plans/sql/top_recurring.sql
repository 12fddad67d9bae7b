-- @ledger
WITH r AS (
  SELECT merchant, count(*) AS frequency, CAST(sum(debit) AS DOUBLE) / count(*) AS avg_amount,
         sum(debit) AS total_amount,
         arg_min(description, txn_seq) FILTER (WHERE description IS NOT NULL) AS sample_description
  FROM spending GROUP BY merchant
  HAVING count(*) >= 3 AND sum(debit) <= 50 * count(*)
),
k AS (SELECT row_number() OVER (ORDER BY total_amount DESC, merchant) AS rank, * FROM r)
SELECT rank, merchant, frequency, avg_amount, total_amount, sample_description,
       sum(total_amount) OVER () AS top_total
FROM k WHERE rank <= 10 ORDER BY rank
