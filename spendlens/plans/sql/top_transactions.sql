-- @ledger
SELECT row_number() OVER (ORDER BY debit DESC, txn_seq) AS rank, txn_seq, account_key, txn_ts,
       description, merchant, category, allocation, debit
FROM spending ORDER BY debit DESC, txn_seq LIMIT 10
