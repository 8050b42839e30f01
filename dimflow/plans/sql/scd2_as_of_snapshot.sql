-- The versioned dimension as it stood at 2023-07-01.
SELECT account_id, full_name, age, city, country, segment, email, credit_limit, tags, address, effective_date, end_date
FROM account_history
WHERE (effective_date IS NULL OR effective_date <= TIMESTAMPTZ '2023-07-01 00:00:00+00')
  AND (end_date IS NULL OR end_date > TIMESTAMPTZ '2023-07-01 00:00:00+00')
