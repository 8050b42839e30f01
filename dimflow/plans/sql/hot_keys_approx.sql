-- Accounts holding at least 1% of the feed (exact counts).
WITH n AS (SELECT count(*) AS total FROM account_changes)
SELECT account_id, count(*)::BIGINT AS row_count, count(*) / any_value(n.total) AS share
FROM account_changes, n WHERE account_id IS NOT NULL
GROUP BY account_id HAVING count(*) >= 0.01 * any_value(n.total)
