-- Stored lake plus the latest accepted run of every missing day and base.
WITH runs AS (
    SELECT logical_date, base_currency, run_no,
           arg_max({'status': status, 'body': body}, attempt).status AS status,
           arg_max({'status': status, 'body': body}, attempt).body AS body
    FROM rate_responses
    GROUP BY logical_date, base_currency, run_no
),
parsed AS (
    SELECT *,
           CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
    FROM runs
),
entries AS (
    SELECT p.logical_date, p.base_currency, p.run_no,
           COUNT(*) AS n, COUNT(DISTINCT e.key) AS n_keys,
           COUNT(*) FILTER (WHERE e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS n_numbers
    FROM parsed p, json_each(json_extract(p.doc, '$.rates')) e
    WHERE json_type(p.doc, '$.rates') = 'OBJECT'
    GROUP BY ALL
),
judged AS (
    SELECT p.*,
           CASE
             WHEN p.status IS NULL OR p.status NOT BETWEEN 200 AND 299 THEN 'fetch_failed'
             WHEN p.doc IS NULL THEN 'bad_json'
             WHEN coalesce(json_type(p.doc, '$.rates'), 'NULL') <> 'OBJECT' OR coalesce(e.n, 0) = 0 THEN 'no_rates'
             WHEN e.n_numbers < e.n THEN 'bad_rate'
             WHEN e.n_keys < e.n THEN 'repeated_code'
             WHEN coalesce(json_type(p.doc, '$.date'), 'NULL') <> 'NULL'
                  AND (json_type(p.doc, '$.date') <> 'VARCHAR'
                       OR NOT regexp_full_match(json_extract_string(p.doc, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       OR try_strptime(json_extract_string(p.doc, '$.date'), '%Y-%m-%d') IS NULL) THEN 'bad_date'
           END AS reason
    FROM parsed p
    LEFT JOIN entries e USING (logical_date, base_currency, run_no)
),
accepted AS (
    SELECT logical_date, base_currency, run_no,
           coalesce(CAST(strptime(json_extract_string(doc, '$.date'), '%Y-%m-%d') AS DATE), logical_date) AS rate_date,
           doc
    FROM judged WHERE reason IS NULL
),
flat AS (
    SELECT a.logical_date, a.base_currency, a.run_no, e.key AS currency_code, a.rate_date,
           CAST(e.value AS DOUBLE) AS rate
    FROM accepted a, json_each(json_extract(a.doc, '$.rates')) e
),
latest AS (
    SELECT logical_date, base_currency, MAX(run_no) AS run_no FROM accepted GROUP BY ALL
),
lake_new AS (
    SELECT f.base_currency, f.logical_date AS date, f.currency_code, f.rate_date, f.rate
    FROM flat f JOIN latest l USING (logical_date, base_currency, run_no)
),
bases AS (SELECT DISTINCT base_currency FROM rate_responses),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-05-01', DATE '2026-11-01', INTERVAL 1 DAY) t(d)),
missing AS (
    SELECT b.base_currency, d.date FROM bases b, days d
    WHERE NOT EXISTS (SELECT 1 FROM stored_rates s WHERE s.base_currency = b.base_currency AND s.date = d.date)
)
SELECT base_currency, date, currency_code, rate_date, rate FROM stored_rates
UNION ALL
SELECT n.base_currency, n.date, n.currency_code, n.rate_date, n.rate
FROM lake_new n JOIN missing m USING (base_currency, date)
