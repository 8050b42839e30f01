-- Dimension rows the batch does not mention.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
)
SELECT t.* FROM account_dim t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.account_id = t.account_id)
