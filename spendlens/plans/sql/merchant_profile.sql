-- @ledger
SELECT merchant, count(*) AS frequency, CAST(sum(debit) AS DOUBLE) / count(*) AS avg_amount,
       sum(debit) AS total_amount,
       arg_min(description, txn_seq) FILTER (WHERE description IS NOT NULL) AS sample_description
FROM spending GROUP BY merchant
