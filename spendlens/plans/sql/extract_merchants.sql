-- @ledger
SELECT txn_seq, cleaned, extracted FROM labelled WHERE cleaned IS NOT NULL
