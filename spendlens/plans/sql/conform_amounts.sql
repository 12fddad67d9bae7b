-- @ledger
SELECT txn_seq, debit_raw, credit_raw, debit, credit FROM typed
