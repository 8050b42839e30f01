-- Current versions of the versioned dimension.
SELECT * FROM account_history WHERE is_current
