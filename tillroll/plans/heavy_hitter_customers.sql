-- Customers with at least half a percent of all order rows.
WITH orders_clean AS (
    SELECT coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE END) AS order_date, year, month, day, shop_id, customer_id,
           coalesce(product_category, 'Not_Defined') AS product_category,
           round(CASE WHEN regexp_full_match(revenue_before_discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(revenue_before_discount) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) AS revenue_before_discount,
           round(CASE WHEN regexp_full_match(discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(discount) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) AS discount,
           CASE WHEN regexp_matches(regexp_replace(discount_currency, '[^a-zA-Z0-9]', '', 'g'), '^local|LOCAL') THEN 'LKR' ELSE 'EUR' END AS discount_currency_new,
           coalesce(contains(lower(regexp_replace(discount_currency, '[^a-zA-Z0-9]', '', 'g')), 'local'), false) AS is_local,
           source_file::VARCHAR AS source_file, source_row
    FROM order_rows
),
shops_clean AS (
    SELECT shop_id,
           string_split(shop_name, ' ')[1] AS shop_name,
           CASE WHEN len(string_split(shop_name, ' ')) >= 2 THEN string_split(shop_name, ' ')[2] END AS market,
           upper(regexp_replace(local_currency, '^\s+|\s+$', '', 'g')) AS currency
    FROM (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY exported_at DESC) AS rn FROM shop_list)
    WHERE rn = 1
),
rates_clean AS (
    SELECT rate_date, base, quote, round(v, 8)::DECIMAL(14,8) AS rate
    FROM (
        SELECT rate_date, base, quote, v,
               row_number() OVER (PARTITION BY rate_date, base, quote ORDER BY fetched_at DESC, v DESC) AS rn
        FROM (SELECT coalesce(CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rate_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(rate_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(rate_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(rate_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(rate_date, '%d-%m-%Y')::DATE END) AS rate_date, base, quote, CASE WHEN regexp_full_match(rate, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(rate) AS DECIMAL(38,18)) END AS v, fetched_at FROM fx_rates)
        WHERE rate_date IS NOT NULL AND v > 0
    )
    WHERE rn = 1
),
enriched AS (
    SELECT o.*, s.market, s.currency,
           CASE WHEN o.product_category = 'NaN' THEN 'Not_Defined' ELSE o.product_category END AS category,
           CASE WHEN o.is_local AND coalesce(s.currency <> 'EUR', true) THEN r.rate ELSE 1 END AS applied_rate
    FROM orders_clean o
    JOIN shops_clean s ON o.shop_id = s.shop_id
    LEFT JOIN rates_clean r ON r.quote = 'EUR' AND r.base = s.currency AND r.rate_date = o.order_date
    WHERE NOT (o.is_local AND coalesce(s.currency <> 'EUR', true) AND r.rate IS NULL)
),
fact AS (
    SELECT *, revenue_before_discount::DECIMAL(24,6) AS gross,
           abs(coalesce(discount, 0))::DECIMAL(24,6) * applied_rate AS disc_eur,
           revenue_before_discount::DECIMAL(24,6) - abs(coalesce(discount, 0))::DECIMAL(24,6) * applied_rate AS net
    FROM enriched
),
dated AS (SELECT * FROM fact WHERE order_date IS NOT NULL)
SELECT customer_id, count(*) AS rows_estimate FROM dated WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) >= 0.005 * (SELECT count(*) FROM dated WHERE customer_id IS NOT NULL)
