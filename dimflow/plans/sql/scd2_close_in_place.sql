-- Type 2 closing in place: a changed current row is overwritten and closed, no successor.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
)
SELECT t.account_id,
  CASE WHEN u THEN s.full_name ELSE t.full_name END, CASE WHEN u THEN s.age ELSE t.age END,
  CASE WHEN u THEN s.city ELSE t.city END, CASE WHEN u THEN s.country ELSE t.country END,
  CASE WHEN u THEN s.segment ELSE t.segment END, CASE WHEN u THEN s.email ELSE t.email END,
  CASE WHEN u THEN s.credit_limit ELSE t.credit_limit END, t.tags, t.address, t.effective_date,
  CASE WHEN u THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE t.end_date END, CASE WHEN u THEN false ELSE t.is_current END,
  t.created_at, t.updated_at, t.created_by, t.updated_by
FROM (SELECT t.*, s.change_id IS NOT NULL AND coalesce(t.is_current, false) AND (coalesce(t.full_name <> s.full_name, false) OR coalesce(t.age <> s.age, false)
    OR coalesce(t.city <> s.city, false) OR coalesce(t.country <> s.country, false)
    OR coalesce(t.segment <> s.segment, false) OR coalesce(t.email <> s.email, false)
    OR coalesce(t.credit_limit <> s.credit_limit, false)) AS u,
             s.full_name AS s_full_name
      FROM account_history t LEFT JOIN s ON t.account_id = s.account_id) t
LEFT JOIN s ON t.account_id = s.account_id
UNION ALL
SELECT account_id, full_name, age, city, country, segment, email, credit_limit, tags, address, TIMESTAMPTZ '2025-01-01 00:00:00+00', NULL::TIMESTAMPTZ, true, NULL::TIMESTAMPTZ, NULL::TIMESTAMPTZ, NULL::VARCHAR, NULL::VARCHAR
FROM s WHERE NOT EXISTS (SELECT 1 FROM account_history t WHERE t.account_id = s.account_id)
