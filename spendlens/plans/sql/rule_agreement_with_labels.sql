-- @ledger
WITH lab AS (
  SELECT txn_seq, arg_max(category, (labeled_at, category)) AS label_category
  FROM category_labels GROUP BY txn_seq
),
ruled AS (SELECT DISTINCT txn_seq, category FROM ledger)
SELECT label_category, count(*) AS labelled,
       count(*) FILTER (WHERE r.category = lab.label_category) AS agreeing,
       100.0 * count(*) FILTER (WHERE r.category = lab.label_category) / count(*) AS agreement_pct
FROM lab JOIN ruled r USING (txn_seq) GROUP BY label_category
