-- The whole feed with its effective date replaced by the processing time.
SELECT * REPLACE (TIMESTAMPTZ '2025-01-01 00:00:00+00' AS effective_date) FROM account_changes
