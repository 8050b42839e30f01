-- Rows to insert for keys the dimension lacks.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
)
SELECT account_id, full_name, age, city, country, segment, email, credit_limit, tags, address, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at FROM s
WHERE NOT EXISTS (SELECT 1 FROM account_dim t WHERE t.account_id = s.account_id)
