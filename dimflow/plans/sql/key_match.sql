-- Pairs of dimension rows and batch rows with equal keys.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
)
SELECT t.account_id, s.change_id FROM account_dim t JOIN s ON t.account_id = s.account_id
