-- Every rate entry of every parseable response body.
WITH entries AS (
    SELECT response_id, fetched_at, base, http_status, success, day, sym AS quote, json_extract(m, '$."' || sym || '"') AS v
    FROM (SELECT *, unnest(json_keys(m)) AS sym FROM (
        SELECT response_id, fetched_at, base, http_status, json_extract(body, '$.success')::VARCHAR AS success, day,
               json_extract(json_extract(body, '$.rates'), '$."' || day || '"') AS m
        FROM (SELECT *, unnest(json_keys(body, '$.rates')) AS day FROM rate_responses
              WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.rates') = 'OBJECT')
        WHERE json_type(json_extract(json_extract(body, '$.rates'), '$."' || day || '"')) = 'OBJECT'))
)
SELECT response_id, fetched_at, base, try_strptime(day, '%Y-%m-%d')::DATE AS rate_date, quote,
       round(CASE WHEN json_type(v) = 'NULL' THEN NULL ELSE v::VARCHAR::DECIMAL(38,18) END, 8)::DECIMAL(14,8) AS rate
FROM entries
