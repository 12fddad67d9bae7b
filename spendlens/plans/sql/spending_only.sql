-- @ledger
SELECT * FROM spending
