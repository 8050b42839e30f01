-- Rows an overwrite-style merge would insert, update, leave unchanged or not touch.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
),
actions AS (
  SELECT 'inserted' AS action FROM s WHERE NOT EXISTS (SELECT 1 FROM account_dim t WHERE t.account_id = s.account_id)
  UNION ALL
  SELECT CASE WHEN ((t.full_name IS DISTINCT FROM s.full_name) OR (t.age IS DISTINCT FROM s.age)
    OR (t.city IS DISTINCT FROM s.city) OR (t.country IS DISTINCT FROM s.country)
    OR (t.segment IS DISTINCT FROM s.segment) OR (t.email IS DISTINCT FROM s.email)
    OR (t.credit_limit IS DISTINCT FROM s.credit_limit)) THEN 'updated' ELSE 'unchanged' END FROM account_dim t JOIN s ON t.account_id = s.account_id
  UNION ALL
  SELECT 'target_only' FROM account_dim t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.account_id = t.account_id)
)
SELECT a.action, count(x.action)::BIGINT AS row_count
FROM (VALUES ('inserted'), ('updated'), ('unchanged'), ('target_only')) a(action)
LEFT JOIN actions x ON x.action = a.action GROUP BY a.action
