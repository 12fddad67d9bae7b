SELECT txn_seq, arg_max(account_key, (labeled_at, category)) AS account_key,
       arg_max(category, (labeled_at, category)) AS category, max(labeled_at) AS labeled_at,
       count(*) - 1 AS relabels
FROM category_labels GROUP BY txn_seq
