-- Per matched pair: a tracked column differs, NULL counting as a value.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
)
SELECT t.account_id, s.change_id,
  (t.full_name IS DISTINCT FROM s.full_name) OR (t.age IS DISTINCT FROM s.age)
  OR (t.city IS DISTINCT FROM s.city) OR (t.country IS DISTINCT FROM s.country)
  OR (t.segment IS DISTINCT FROM s.segment) OR (t.email IS DISTINCT FROM s.email)
  OR (t.credit_limit IS DISTINCT FROM s.credit_limit) AS changed
FROM account_dim t JOIN s ON t.account_id = s.account_id
