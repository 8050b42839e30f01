-- Account batches later than the dimension's newest update, in apply order.
WITH mark AS (SELECT max(updated_at) AS hwm FROM account_dim),
p AS (SELECT m.* FROM batch_manifest m, mark WHERE m.target = 'account' AND (mark.hwm IS NULL OR m.as_of > mark.hwm))
SELECT batch_id, as_of, actor, (row_number() OVER (ORDER BY as_of, batch_id))::INTEGER AS apply_order,
       (SELECT count(DISTINCT change_id) FROM account_changes c WHERE c.batch_id = p.batch_id)::BIGINT AS change_rows
FROM p
