-- @ledger
SELECT * FROM ledger
WHERE txn_ts >= TIMESTAMP '2024-03-01 00:00:00' AND txn_ts <= TIMESTAMP '2024-06-30 00:00:00'
