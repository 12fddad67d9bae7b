-- @ledger
SELECT DISTINCT l.category, coalesce(a.allocation, 'other') AS allocation
FROM labelled l LEFT JOIN alloc a ON a.category = l.category
