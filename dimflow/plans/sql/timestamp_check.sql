-- Legacy price rows whose bounds are not timestamps or that end before they start.
WITH p AS (
  SELECT *, CASE
    WHEN NOT (valid_from IS NULL OR (regexp_matches(valid_from, '^(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?$') AND try_strptime(replace(valid_from, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL)) THEN 'bad_valid_from'
    WHEN NOT (valid_to IS NULL OR (regexp_matches(valid_to, '^(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):([0-5]\d):([0-5]\d))?$') AND try_strptime(replace(valid_to, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) IS NOT NULL)) THEN 'bad_valid_to'
    WHEN CAST(try_strptime(replace(valid_to, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS TIMESTAMPTZ) < CAST(try_strptime(replace(valid_from, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS TIMESTAMPTZ) THEN 'ends_before_start' END AS problem
  FROM store_price
)
SELECT store_id, sku, valid_from, valid_to, problem FROM p WHERE problem IS NOT NULL
