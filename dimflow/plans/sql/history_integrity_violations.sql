-- Accounts whose stored versions break the versioning rules (pairs compared directly).
WITH h AS (SELECT *, row_number() OVER () AS rid FROM account_history WHERE account_id IS NOT NULL),
ok AS (SELECT * FROM h WHERE NOT coalesce(end_date <= effective_date, false)),
counts AS (
  SELECT account_id,
    count(*) FILTER (WHERE is_current) AS current_rows,
    count(*) FILTER (WHERE is_current IS NULL) AS null_flags,
    count(*) FILTER (WHERE (is_current AND end_date IS NOT NULL) OR (NOT is_current AND end_date IS NULL)) AS mismatched,
    count(*) FILTER (WHERE end_date <= effective_date) AS backwards
  FROM h GROUP BY account_id
),
pairs AS (
  SELECT a.account_id, count(*) AS overlaps FROM ok a JOIN ok b ON a.account_id = b.account_id AND a.rid < b.rid
  WHERE (a.effective_date IS NULL OR b.end_date IS NULL OR a.effective_date < b.end_date)
    AND (b.effective_date IS NULL OR a.end_date IS NULL OR b.effective_date < a.end_date)
  GROUP BY a.account_id
)
SELECT c.account_id, c.current_rows::BIGINT AS current_rows, c.null_flags::BIGINT AS null_flags,
  c.mismatched::BIGINT AS mismatched, c.backwards::BIGINT AS backwards, coalesce(p.overlaps, 0)::BIGINT AS overlaps
FROM counts c LEFT JOIN pairs p USING (account_id)
WHERE c.current_rows <> 1 OR c.null_flags > 0 OR c.mismatched > 0 OR c.backwards > 0 OR coalesce(p.overlaps, 0) > 0
