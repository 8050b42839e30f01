-- Event counts for 1-3 January upserted with those of 4-6 January, on (user_id, event_type).
WITH t AS (SELECT user_id, event_type, count(*)::BIGINT AS event_count FROM events
           WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2024-01-04' GROUP BY ALL),
b AS (SELECT user_id, event_type, count(*)::BIGINT AS event_count FROM events
      WHERE ts >= TIMESTAMP '2024-01-04' AND ts < TIMESTAMP '2024-01-07' GROUP BY ALL)
SELECT t.user_id, t.event_type, coalesce(b.event_count, t.event_count) AS event_count
FROM t LEFT JOIN b ON t.user_id = b.user_id AND t.event_type = b.event_type
UNION ALL
SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = b.user_id AND t.event_type = b.event_type)
