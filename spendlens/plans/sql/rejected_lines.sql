-- @ledger
SELECT txn_seq, account_key, source_file, date_raw,
  CASE WHEN date_t IS NULL OR date_t = '' THEN 'missing_date' ELSE 'unparsable_date' END AS reason
FROM typed WHERE txn_ts IS NULL
