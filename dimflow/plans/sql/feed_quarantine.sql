-- Deliveries a replay does not apply, with the first reason that holds.
WITH once AS (
  SELECT change_id, any_value(batch_id) AS batch_id, any_value(account_id) AS account_id,
         any_value(extracted_at) AS extracted_at, count(*)::BIGINT AS copies
  FROM account_changes GROUP BY change_id
), labelled AS (
  SELECT o.*, CASE
    WHEN o.account_id IS NULL THEN 'null_key'
    WHEN o.batch_id NOT IN (SELECT batch_id FROM batch_manifest WHERE target = 'account') THEN 'unknown_batch'
    WHEN EXISTS (SELECT 1 FROM account_changes x WHERE x.batch_id = o.batch_id AND x.account_id = o.account_id
                 AND (x.extracted_at > o.extracted_at OR (x.extracted_at = o.extracted_at AND x.change_id > o.change_id)))
      THEN 'superseded' END AS reason
  FROM once o
)
SELECT change_id, batch_id, account_id, reason, copies FROM labelled WHERE reason IS NOT NULL
