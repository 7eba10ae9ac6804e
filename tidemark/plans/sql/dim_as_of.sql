-- The dimension at 2026-01-01 00:00:00, half-open validity.
SELECT * FROM dim_user
WHERE _valid_from <= TIMESTAMP '2026-01-01 00:00:00' AND _valid_to > TIMESTAMP '2026-01-01 00:00:00'
