WITH names AS (
  SELECT rule_set FROM category_keywords
  UNION SELECT rule_set FROM category_allocations
  UNION SELECT rule_set FROM budget_targets
  UNION SELECT rule_set FROM known_merchants
  UNION SELECT rule_set FROM accounts WHERE rule_set IS NOT NULL
  UNION SELECT 'base'
),
counts AS (
  SELECT 'categories' AS section, rule_set, count(*) AS entries FROM category_keywords GROUP BY rule_set
  UNION ALL SELECT 'allocations', rule_set, count(*) FROM category_allocations GROUP BY rule_set
  UNION ALL SELECT 'budget_percentages', rule_set, count(*) FROM budget_targets GROUP BY rule_set
  UNION ALL SELECT 'known_merchants', rule_set, count(DISTINCT merchant) FROM known_merchants GROUP BY rule_set
)
SELECT n.rule_set, s.section,
       CASE WHEN c.rule_set IS NOT NULL THEN n.rule_set ELSE 'base' END AS source_rule_set,
       coalesce(c.entries, b.entries, 0) AS entries
FROM names n
CROSS JOIN (VALUES ('categories'), ('allocations'), ('budget_percentages'), ('known_merchants')) s(section)
LEFT JOIN counts c ON c.section = s.section AND c.rule_set = n.rule_set
LEFT JOIN counts b ON b.section = s.section AND b.rule_set = 'base'
