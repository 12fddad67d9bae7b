-- @ledger
SELECT * FROM ledger WHERE regexp_matches(description, '(?i)coffee|caf[eé]')
