-- @ledger
SELECT DISTINCT account_key, category FROM spending
