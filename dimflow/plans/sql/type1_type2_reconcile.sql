-- Accounts where the overwrite-style table and the current versions disagree.
WITH d AS (SELECT DISTINCT account_id, full_name, age, city, country, segment, email, credit_limit FROM account_dim WHERE account_id IS NOT NULL),
h AS (SELECT DISTINCT account_id, full_name, age, city, country, segment, email, credit_limit FROM account_history WHERE account_id IS NOT NULL AND is_current),
k AS (SELECT account_id FROM d UNION SELECT account_id FROM h),
diffs AS (
  SELECT account_id FROM (SELECT * FROM d EXCEPT SELECT * FROM h)
  UNION SELECT account_id FROM (SELECT * FROM h EXCEPT SELECT * FROM d)
)
SELECT k.account_id, CASE
  WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.account_id = k.account_id) THEN 'only_dim'
  WHEN NOT EXISTS (SELECT 1 FROM d WHERE d.account_id = k.account_id) THEN 'only_history'
  ELSE 'differs' END AS status
FROM k WHERE k.account_id IN (SELECT account_id FROM diffs)
