SELECT txn_seq, account_key, source_file, landed_at, txn_date, transaction_type, description, debit, credit, memo
FROM statement_lines
