-- @ledger
WITH v AS (SELECT DISTINCT * FROM unified)
SELECT u.txn_seq, min(u.source_file) AS source_file, min(u.account_key) AS account_key,
       count(*) AS occurrences,
       (SELECT count(*) FROM v WHERE v.txn_seq = u.txn_seq) = 1 AS identical
FROM unified u GROUP BY u.txn_seq HAVING count(*) > 1
