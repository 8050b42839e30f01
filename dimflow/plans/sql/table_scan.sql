-- The overwrite-style dimension as stored.
SELECT * FROM account_dim
