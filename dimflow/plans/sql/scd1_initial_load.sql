-- The whole feed, stored unchanged.
SELECT * FROM account_changes
