-- The whole feed with creation and update stamps.
SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at FROM account_changes
