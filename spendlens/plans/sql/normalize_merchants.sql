-- @ledger
SELECT txn_seq, description, merchant FROM labelled
