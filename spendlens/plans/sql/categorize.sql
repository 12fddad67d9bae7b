-- @ledger
SELECT txn_seq, description, category FROM labelled
