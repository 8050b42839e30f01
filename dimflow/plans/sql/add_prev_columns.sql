-- The whole feed with prev_segment added; prev_city kept as supplied.
SELECT *, NULL::VARCHAR AS prev_segment FROM account_changes
