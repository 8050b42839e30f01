-- For each change, the stored versions valid when it was extracted.
WITH c AS (SELECT DISTINCT ON (change_id) change_id, account_id, extracted_at FROM account_changes WHERE account_id IS NOT NULL)
SELECT c.change_id, c.account_id, c.extracted_at, h.effective_date, h.end_date, h.city
FROM c LEFT JOIN account_history h ON h.account_id = c.account_id
  AND (h.effective_date IS NULL OR h.effective_date <= c.extracted_at)
  AND (h.end_date IS NULL OR h.end_date > c.extracted_at)
