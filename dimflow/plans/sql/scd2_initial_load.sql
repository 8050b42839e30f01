-- The whole feed opened as versions at the processing time.
SELECT * REPLACE (TIMESTAMPTZ '2025-01-01 00:00:00+00' AS effective_date), NULL::TIMESTAMPTZ AS end_date, true AS is_current FROM account_changes
