-- @ledger
SELECT txn_seq, debit, credit, txn_type FROM labelled
