-- Raw order rows breaking a cleansing rule, with the sorted rule names.
SELECT source_file, source_row, reasons FROM (
    SELECT source_file::VARCHAR AS source_file, source_row, list_sort(list_filter([
        CASE WHEN d IS NULL THEN 'bad_date' END,
        CASE WHEN round(CASE WHEN regexp_full_match(discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(discount) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) IS NULL THEN 'bad_discount' END,
        CASE WHEN round(CASE WHEN regexp_full_match(revenue_before_discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(revenue_before_discount) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) IS NULL THEN 'bad_revenue' END,
        CASE WHEN d IS NOT NULL AND (year IS NULL OR month IS NULL OR day IS NULL OR year <> year(d) OR month <> month(d) OR day <> day(d)) THEN 'date_parts' END,
        CASE WHEN product_category IS NULL OR regexp_replace(product_category, '^\s+|\s+$', '', 'g') = '' OR product_category = 'NaN' THEN 'no_category' END,
        CASE WHEN customer_id IS NULL OR regexp_replace(customer_id, '^\s+|\s+$', '', 'g') = '' THEN 'no_customer' END,
        CASE WHEN CASE WHEN regexp_full_match(discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(discount) AS DECIMAL(38,18)) END > 0 THEN 'positive_discount' END,
        CASE WHEN copy_no > 1 THEN 'repeated' END,
        CASE WHEN shop_id IS NULL OR shop_id NOT IN (SELECT shop_id FROM shop_list WHERE shop_id IS NOT NULL) THEN 'unknown_shop' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM (SELECT *, coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE END) AS d, row_number() OVER (PARTITION BY source_file, source_row) AS copy_no FROM order_rows))
WHERE len(reasons) > 0
