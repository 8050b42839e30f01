-- NULL and repeated account keys per batch.
SELECT batch_id, account_id, count(*)::BIGINT AS row_count, count(DISTINCT change_id)::BIGINT AS distinct_changes
FROM account_changes GROUP BY batch_id, account_id
HAVING account_id IS NULL OR count(*) > 1
