-- The whole feed opened as versions under the caller's validity column names.
SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS valid_from, NULL::TIMESTAMPTZ AS valid_to, true AS current_flag FROM account_changes
