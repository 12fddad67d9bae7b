-- @ledger
SELECT * FROM unified
