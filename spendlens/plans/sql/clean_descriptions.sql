-- @ledger
SELECT txn_seq, description, cleaned FROM labelled
