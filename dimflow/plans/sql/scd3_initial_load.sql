-- The whole feed with empty prev_ columns for city and segment.
SELECT * REPLACE (NULL::VARCHAR AS prev_city), NULL::VARCHAR AS prev_segment FROM account_changes
