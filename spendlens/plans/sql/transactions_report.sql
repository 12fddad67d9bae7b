-- @ledger
SELECT row_number() OVER (ORDER BY debit DESC, txn_seq) AS rank,
       strftime(txn_ts, '%Y-%m-%d') AS date_text, description, merchant, category, allocation,
       '$' || format('{:,.2f}', debit) AS amount_text, txn_type
FROM spending
WHERE txn_ts >= TIMESTAMP '2023-01-01 00:00:00' AND txn_ts <= TIMESTAMP '2024-12-31 00:00:00'
  AND category = 'Dining' AND regexp_matches(description, '(?i)coffee')
ORDER BY debit DESC, txn_seq LIMIT 10
