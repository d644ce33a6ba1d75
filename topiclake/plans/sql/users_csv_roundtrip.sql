-- Every user row, unchanged.
SELECT * FROM users
