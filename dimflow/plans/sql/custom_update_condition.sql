-- Type 2 with history where a version closes only when the credit limit rises.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
),
cur AS (
  SELECT t.*, (s.account_id IS NOT NULL AND coalesce(s.credit_limit > t.credit_limit, false)) AS closes
  FROM account_history t LEFT JOIN s ON t.account_id = s.account_id
  WHERE coalesce(t.is_current, false)
)
SELECT * FROM account_history WHERE NOT coalesce(is_current, false)
UNION ALL
SELECT account_id, full_name, age, city, country, segment, email, credit_limit, tags, address, effective_date,
  CASE WHEN closes THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE end_date END, CASE WHEN closes THEN false ELSE is_current END,
  created_at, CASE WHEN closes THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE updated_at END,
  created_by, CASE WHEN closes THEN 'svc_etl_nightly' ELSE updated_by END
FROM cur
UNION ALL
SELECT s.account_id, s.full_name, s.age, s.city, s.country, s.segment, s.email, s.credit_limit, s.tags, s.address, TIMESTAMPTZ '2025-01-01 00:00:00+00', NULL::TIMESTAMPTZ, true, TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00', 'svc_etl_nightly', 'svc_etl_nightly'
FROM s
WHERE EXISTS (SELECT 1 FROM cur WHERE cur.account_id = s.account_id AND cur.closes)
   OR NOT EXISTS (SELECT 1 FROM cur WHERE cur.account_id = s.account_id)
