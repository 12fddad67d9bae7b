-- @ledger
WITH l AS (
  SELECT source_file, min(account_key) AS account_key, min(landed_at) AS landed_at,
         count(*) AS lines, count(DISTINCT txn_seq) AS distinct_lines,
         count(*) FILTER (WHERE txn_ts IS NULL) AS rejected
  FROM typed GROUP BY 1
),
b AS (
  SELECT source_file, min(txn_ts) AS first_txn_ts, max(txn_ts) AS last_txn_ts,
         sum(debit) AS total_debit, sum(credit) AS total_credit
  FROM ledger GROUP BY 1
)
SELECT l.source_file, l.account_key, l.landed_at, l.lines, l.distinct_lines, l.rejected,
       b.first_txn_ts, b.last_txn_ts, coalesce(b.total_debit, 0) AS total_debit,
       coalesce(b.total_credit, 0) AS total_credit
FROM l LEFT JOIN b USING (source_file)
