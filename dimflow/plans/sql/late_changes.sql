-- Changes delivered after a newer extraction of the same account arrived in an earlier batch.
WITH b AS (SELECT batch_id, as_of FROM batch_manifest WHERE target = 'account'),
r AS (SELECT c.*, b.as_of FROM account_changes c JOIN b ON b.batch_id = c.batch_id WHERE c.account_id IS NOT NULL),
late AS (
  SELECT r.change_id, r.batch_id, r.account_id, r.extracted_at,
    (SELECT max(e.extracted_at) FROM r e WHERE e.account_id = r.account_id
       AND (e.as_of < r.as_of OR (e.as_of = r.as_of AND e.batch_id < r.batch_id))) AS newer_extracted_at
  FROM r
)
SELECT DISTINCT ON (change_id) * FROM late WHERE extracted_at < newer_extracted_at
