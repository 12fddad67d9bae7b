-- @ledger
SELECT * FROM ledger WHERE category = 'Dining'
