-- Per UTC load day: arrivals, undated, late rows and lateness.
SELECT load_date, count(*) AS rows_loaded, count(*) FILTER (WHERE d IS NULL) AS undated_rows,
       count(*) FILTER (WHERE load_date - d > 2) AS late_rows, max(load_date - d)::INTEGER AS max_lateness_days
FROM (SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE END) AS d FROM order_rows)
GROUP BY load_date
