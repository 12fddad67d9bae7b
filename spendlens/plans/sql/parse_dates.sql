-- @ledger
SELECT txn_seq, date_raw, txn_ts FROM typed WHERE txn_ts IS NOT NULL
