-- Type 3 on the previous-value columns only: city and segment trigger and change, on current rows.
WITH s AS (
  SELECT c.* FROM account_changes c JOIN batch_manifest m ON m.batch_id = c.batch_id
  WHERE c.account_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c.account_id
    ORDER BY m.as_of DESC, c.batch_id DESC, c.extracted_at DESC, c.change_id DESC) = 1
),
j AS (
  SELECT t.*, s.account_id IS NOT NULL AND coalesce(t.is_current, false) AND (coalesce(t.city <> s.city, false) OR coalesce(t.segment <> s.segment, false)) AS u,
         s.full_name AS s_full_name, s.age AS s_age, s.city AS s_city, s.segment AS s_segment, s.email AS s_email
  FROM account_prev t LEFT JOIN s ON t.account_id = s.account_id
)
SELECT t.account_id, t.full_name, t.age, CASE WHEN u THEN s.city ELSE t.city END, CASE WHEN u THEN s.segment ELSE t.segment END, t.email, CASE WHEN u THEN t.city ELSE t.prev_city END, CASE WHEN u THEN t.segment ELSE t.prev_segment END, t.is_current, t.created_at, CASE WHEN u THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE t.updated_at END 
FROM j t LEFT JOIN s ON t.account_id = s.account_id
UNION ALL
SELECT s.account_id, s.full_name, s.age, s.city, s.segment, s.email, s.prev_city, NULL::VARCHAR, true, TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00' 
FROM s WHERE NOT EXISTS (SELECT 1 FROM account_prev t WHERE t.account_id = s.account_id)
