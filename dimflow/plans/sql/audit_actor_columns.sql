-- Type 1 merge recording who created and who last updated each row.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
)
SELECT t.account_id, s.full_name, s.age, s.city, s.country, s.segment, s.email, s.credit_limit,
       t.tags, t.address, t.created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00', NULL::VARCHAR, 'svc_etl_nightly'
FROM account_dim t JOIN s ON t.account_id = s.account_id
UNION ALL
SELECT t.*, NULL::VARCHAR, NULL::VARCHAR FROM account_dim t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.account_id = t.account_id)
UNION ALL
SELECT account_id, full_name, age, city, country, segment, email, credit_limit, tags, address, TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00', 'svc_etl_nightly', 'svc_etl_nightly' FROM s
WHERE NOT EXISTS (SELECT 1 FROM account_dim t WHERE t.account_id = s.account_id)
