-- Ledger of both statement layouts under the base rule set (DuckDB dialect).
-- ws: every Unicode white-space character; digits are Unicode decimal digits.
WITH unified AS (
  SELECT txn_seq, account_key, source_file, landed_at, txn_date AS date_raw, description,
         debit AS debit_raw, credit AS credit_raw, memo, 'debit_credit' AS layout
  FROM statement_lines
  UNION ALL
  SELECT txn_seq, account_key, source_file, landed_at, txn_date AS date_raw, description,
         amount AS debit_raw, CAST(NULL AS VARCHAR) AS credit_raw, CAST(NULL AS VARCHAR) AS memo,
         'single_amount' AS layout
  FROM amount_lines
),
trimmed AS (
  SELECT *,
    regexp_replace(date_raw, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS date_t,
    regexp_replace(debit_raw, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS debit_t,
    regexp_replace(credit_raw, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS credit_t
  FROM unified
),
typed AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(date_t || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(date_t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN try_strptime(replace(date_t, 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(date_t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(date_t, '%m/%d/%Y')
    END AS txn_ts,
    coalesce(CASE WHEN regexp_full_match(debit_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN TRY_CAST(debit_t AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS debit,
    coalesce(CASE WHEN regexp_full_match(credit_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN TRY_CAST(credit_t AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2))) AS credit
  FROM trimmed
),
kw AS (
  SELECT category_pos, category, lower(keyword) AS kw FROM category_keywords WHERE rule_set = 'base'
),
alloc AS (
  SELECT category, allocation FROM category_allocations WHERE rule_set = 'base'
),
km AS (
  SELECT position, merchant FROM known_merchants WHERE rule_set = 'base'
),
descs AS (
  SELECT DISTINCT description FROM unified WHERE description IS NOT NULL AND description <> ''
),
desc_cat AS (
  SELECT d.description, arg_min(k.category, k.category_pos) AS category
  FROM descs d JOIN kw k ON contains(lower(d.description), k.kw)
  GROUP BY d.description
),
clean1 AS (
  SELECT description,
    regexp_replace(
     regexp_replace(
      regexp_replace(
       regexp_replace(
        regexp_replace(
         regexp_replace(
          lower(regexp_replace(description, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
          '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
         'purchase[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*on[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}', '', 'g'),
        'purchase[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*at', '', 'g'),
       'payment.*', '', 's'),
      '\p{Nd}+\.\p{Nd}{2}$', ''),
     '[-_.,]', ' ', 'g') AS cleaned
  FROM descs
),
clean2 AS (
  SELECT description, cleaned,
    regexp_replace(
     regexp_replace(
      regexp_replace(cleaned, '^\*|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]\*$', '', 'g'),
      '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
     '^ | $', '', 'g') AS stripped
  FROM clean1
),
desc_known AS (
  SELECT c.description, arg_min(k.merchant, k.position) AS known_merchant
  FROM clean1 c JOIN km k ON contains(c.cleaned, k.merchant)
  GROUP BY c.description
),
desc_merchant AS (
  SELECT c.description, c.cleaned, dk.known_merchant,
    coalesce(trim(list_filter(string_split_regex(c.stripped, '[,\\|]'),
                  lambda p: length(trim(p)) > 2
                    AND trim(p) NOT IN ('online', 'web', 'pos', 'debit', 'credit', 'purchase', 'payment'))[1]),
             'Other') AS extracted
  FROM clean2 c LEFT JOIN desc_known dk ON dk.description = c.description
),
labelled AS (
  SELECT t.*,
    CASE WHEN t.description IS NULL OR t.description = '' THEN 'Other'
         ELSE coalesce(dc.category, 'Other') END AS category,
    dm.cleaned, dm.known_merchant, dm.extracted,
    CASE WHEN t.description IS NULL OR t.description = '' THEN 'Unknown'
         ELSE coalesce(dm.known_merchant, dm.extracted) END AS merchant,
    CASE WHEN t.credit > 0 THEN 'Credit' WHEN t.debit > 0 THEN 'Debit' ELSE 'Other' END AS txn_type
  FROM typed t
  LEFT JOIN desc_cat dc ON dc.description = t.description
  LEFT JOIN desc_merchant dm ON dm.description = t.description
),
ledger AS (
  SELECT l.txn_seq, l.account_key, l.source_file, l.txn_ts, l.description, l.debit, l.credit,
         l.category, coalesce(a.allocation, 'other') AS allocation, l.merchant, l.txn_type, l.memo
  FROM labelled l LEFT JOIN alloc a ON a.category = l.category
  WHERE l.txn_ts IS NOT NULL
),
spending AS (
  SELECT * FROM ledger WHERE txn_type = 'Debit' AND category <> 'Transfer'
)
