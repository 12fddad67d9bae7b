-- @ledger
SELECT * FROM ledger
