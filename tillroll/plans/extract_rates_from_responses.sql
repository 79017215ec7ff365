-- One latest positive rate per day, base and quote from usable responses.
WITH entries AS (
    SELECT response_id, fetched_at, base, http_status, success, day, sym AS quote, json_extract(m, '$."' || sym || '"') AS v
    FROM (SELECT *, unnest(json_keys(m)) AS sym FROM (
        SELECT response_id, fetched_at, base, http_status, json_extract(body, '$.success')::VARCHAR AS success, day,
               json_extract(json_extract(body, '$.rates'), '$."' || day || '"') AS m
        FROM (SELECT *, unnest(json_keys(body, '$.rates')) AS day FROM rate_responses
              WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.rates') = 'OBJECT')
        WHERE json_type(json_extract(json_extract(body, '$.rates'), '$."' || day || '"')) = 'OBJECT'))
)
SELECT rate_date, base, quote, round(val, 8)::DECIMAL(14,8) AS rate, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY rate_date, base, quote ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM (SELECT CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(day, '%Y-%m-%d')::DATE END AS rate_date,
                 base, quote, v::VARCHAR::DECIMAL(38,18) AS val, fetched_at, response_id
          FROM entries WHERE http_status = 200 AND success = 'true' AND json_type(v) IN ('DOUBLE', 'UBIGINT', 'BIGINT'))
    WHERE val > 0 AND rate_date IS NOT NULL)
WHERE rn = 1
