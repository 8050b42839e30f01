-- Per matched pair: a tracked column differs under plain inequality.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
)
SELECT t.account_id, s.change_id,
  coalesce(t.full_name <> s.full_name, false) OR coalesce(t.age <> s.age, false)
  OR coalesce(t.city <> s.city, false) OR coalesce(t.country <> s.country, false)
  OR coalesce(t.segment <> s.segment, false) OR coalesce(t.email <> s.email, false)
  OR coalesce(t.credit_limit <> s.credit_limit, false) AS changed
FROM account_dim t JOIN s ON t.account_id = s.account_id
