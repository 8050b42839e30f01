-- NULL and repeated (store_id, sku) keys per price batch.
SELECT batch_id, store_id, sku, count(*)::BIGINT AS row_count, count(DISTINCT change_id)::BIGINT AS distinct_changes
FROM store_price_changes GROUP BY batch_id, store_id, sku
HAVING store_id IS NULL OR sku IS NULL OR count(*) > 1
