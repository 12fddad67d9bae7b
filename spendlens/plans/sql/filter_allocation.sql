-- @ledger
SELECT * FROM ledger WHERE allocation = 'needs'
