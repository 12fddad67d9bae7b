-- @ledger
SELECT row_number() OVER (ORDER BY debit DESC, txn_seq) AS rank, txn_seq, description, debit FROM spending
