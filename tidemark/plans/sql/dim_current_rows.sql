-- Current rows of the dimension.
SELECT * FROM dim_user WHERE _valid_to = TIMESTAMP '9999-12-31 23:59:59'
