-- @ledger
SELECT txn_seq, cleaned, known_merchant FROM labelled
