-- @ledger
SELECT DISTINCT category FROM spending ORDER BY category
