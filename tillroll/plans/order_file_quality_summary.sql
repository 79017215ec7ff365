-- Per loaded order file: rows, repeats, unreadable dates and amounts, unknown shops.
SELECT source_file::VARCHAR AS source_file, max(loaded_at) AS loaded_at, count(*) AS row_count,
       count(*) - count(DISTINCT source_row) AS repeated_rows,
       count(*) FILTER (WHERE coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE END) IS NULL) AS bad_dates,
       count(*) FILTER (WHERE round(CASE WHEN regexp_full_match(revenue_before_discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(revenue_before_discount) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) IS NULL OR round(CASE WHEN regexp_full_match(discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(discount) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) IS NULL) AS bad_amounts,
       count(*) FILTER (WHERE shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop_list WHERE shop_id IS NOT NULL)) AS unknown_shops
FROM order_rows GROUP BY source_file
