-- @ledger
SELECT * FROM (
  SELECT account_key, row_number() OVER (PARTITION BY account_key ORDER BY debit DESC, txn_seq) AS rank,
         txn_seq, txn_ts, description, merchant, category, debit
  FROM spending
) WHERE rank <= 10
