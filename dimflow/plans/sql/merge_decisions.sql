-- Decision per batch key of a merge, with the tracked columns that changed.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
)
SELECT s.account_id, 'insert' AS action, NULL::VARCHAR[] AS changed_columns FROM s
WHERE NOT EXISTS (SELECT 1 FROM account_dim t WHERE t.account_id = s.account_id)
UNION ALL
SELECT s.account_id,
  CASE WHEN ((t.full_name IS DISTINCT FROM s.full_name) OR (t.age IS DISTINCT FROM s.age)
    OR (t.city IS DISTINCT FROM s.city) OR (t.country IS DISTINCT FROM s.country)
    OR (t.segment IS DISTINCT FROM s.segment) OR (t.email IS DISTINCT FROM s.email)
    OR (t.credit_limit IS DISTINCT FROM s.credit_limit)) THEN 'update' ELSE 'unchanged' END,
  list_filter([
    CASE WHEN t.full_name IS DISTINCT FROM s.full_name THEN 'full_name' END,
    CASE WHEN t.age IS DISTINCT FROM s.age THEN 'age' END,
    CASE WHEN t.city IS DISTINCT FROM s.city THEN 'city' END,
    CASE WHEN t.country IS DISTINCT FROM s.country THEN 'country' END,
    CASE WHEN t.segment IS DISTINCT FROM s.segment THEN 'segment' END,
    CASE WHEN t.email IS DISTINCT FROM s.email THEN 'email' END,
    CASE WHEN t.credit_limit IS DISTINCT FROM s.credit_limit THEN 'credit_limit' END], lambda x: x IS NOT NULL)
FROM account_dim t JOIN s ON t.account_id = s.account_id
