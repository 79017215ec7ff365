-- Per currency pair: unreadable, non-positive, repeated and restated rates and covered days.
SELECT p.base, p.quote, row_count, bad_dates, bad_rates, non_positive, row_count - distinct_rows AS repeated_rows,
       coalesce(valid_days, 0) AS valid_days, coalesce(restated_days, 0) AS restated_days
FROM (SELECT base, quote, count(*) AS row_count,
             count(*) FILTER (WHERE d IS NULL) AS bad_dates,
             count(*) FILTER (WHERE v IS NULL) AS bad_rates,
             count(*) FILTER (WHERE v <= 0) AS non_positive
      FROM (SELECT base, quote, coalesce(CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rate_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(rate_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(rate_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(rate_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(rate_date, '%d-%m-%Y')::DATE END) AS d, CASE WHEN regexp_full_match(rate, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(rate) AS DECIMAL(38,18)) END AS v FROM fx_rates) GROUP BY base, quote) p
JOIN (SELECT base, quote, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM fx_rates) GROUP BY base, quote) q
  ON p.base = q.base AND p.quote = q.quote
LEFT JOIN (SELECT base, quote, count(*) AS valid_days, count(*) FILTER (WHERE n > 1) AS restated_days
           FROM (SELECT base, quote, d, count(DISTINCT round(v, 8)) AS n
                 FROM (SELECT base, quote, coalesce(CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rate_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(rate_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(rate_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(rate_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(rate_date, '%d-%m-%Y')::DATE END) AS d, CASE WHEN regexp_full_match(rate, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(rate) AS DECIMAL(38,18)) END AS v FROM fx_rates)
                 WHERE d IS NOT NULL AND v > 0 GROUP BY base, quote, d)
           GROUP BY base, quote) r
  ON p.base = r.base AND p.quote = r.quote
