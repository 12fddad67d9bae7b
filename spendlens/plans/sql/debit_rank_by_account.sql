-- @ledger
SELECT account_key, row_number() OVER (PARTITION BY account_key ORDER BY debit DESC, txn_seq) AS rank,
       txn_seq, description, debit
FROM spending
