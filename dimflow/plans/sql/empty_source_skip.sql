-- Per registered batch: distinct deliveries in its target's feed, and merge or skip.
WITH n AS (
  SELECT m.batch_id, m.target,
    CASE m.target
      WHEN 'account' THEN (SELECT count(DISTINCT change_id) FROM account_changes c WHERE c.batch_id = m.batch_id)
      WHEN 'store_price' THEN (SELECT count(DISTINCT change_id) FROM store_price_changes c WHERE c.batch_id = m.batch_id)
      ELSE 0 END::BIGINT AS row_count
  FROM batch_manifest m
)
SELECT batch_id, target, row_count, CASE WHEN row_count = 0 THEN 'skip' ELSE 'merge' END AS action FROM n
