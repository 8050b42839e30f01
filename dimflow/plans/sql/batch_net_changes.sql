-- One net change per (batch, account), with the number of distinct deliveries.
SELECT batch_id, account_id, change_id, full_name, age, city, country, segment, email, credit_limit, tags, address,
       extracted_at, count(DISTINCT change_id) OVER (PARTITION BY batch_id, account_id)::BIGINT AS row_count
FROM account_changes WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY batch_id, account_id ORDER BY extracted_at DESC, change_id DESC) = 1
