-- The legacy price history typed, rows with bad or backwards bounds left out.
SELECT store_id, sku, price, currency, status, CAST(try_strptime(replace(valid_from, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS TIMESTAMPTZ) AS effective_date, CAST(try_strptime(replace(valid_to, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS TIMESTAMPTZ) AS end_date, is_current
FROM store_price
WHERE (valid_from IS NULL OR (regexp_matches(valid_from, '^(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?$') AND try_strptime(replace(valid_from, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL)) AND (valid_to IS NULL OR (regexp_matches(valid_to, '^(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?$') AND try_strptime(replace(valid_to, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL)) AND NOT coalesce(CAST(try_strptime(replace(valid_to, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS TIMESTAMPTZ) < CAST(try_strptime(replace(valid_from, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS TIMESTAMPTZ), false)
