-- Windows of days on which orders or ad costs need a rate that is missing.
WITH orders_clean AS (
    SELECT coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(order_date, '%d-%m-%Y')::DATE END) AS order_date, year, month, day, shop_id, customer_id,
           coalesce(product_category, 'Not_Defined') AS product_category,
           round(CASE WHEN regexp_full_match(revenue_before_discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(revenue_before_discount) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) AS revenue_before_discount,
           round(CASE WHEN regexp_full_match(discount, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(discount) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) AS discount,
           CASE WHEN regexp_matches(regexp_replace(discount_currency, '[^a-zA-Z0-9]', '', 'g'), '^local|LOCAL') THEN 'LKR' ELSE 'EUR' END AS discount_currency_new,
           coalesce(contains(lower(regexp_replace(discount_currency, '[^a-zA-Z0-9]', '', 'g')), 'local'), false) AS is_local,
           discount_currency, upper(regexp_replace(discount_currency, '[^a-zA-Z0-9]', '', 'g')) AS label_code,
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
needs AS (
    SELECT order_date AS day, 1 AS order_rows, 0 AS ad_cost_rows,
           unnest(list_distinct(['LKR', CASE WHEN s.shop_id IS NULL THEN NULL WHEN o.is_local THEN s.currency ELSE b.base END])) AS base
    FROM orders_clean o
    LEFT JOIN shops_clean s ON o.shop_id = s.shop_id
    LEFT JOIN (SELECT DISTINCT base FROM rates_clean) b ON b.base = o.label_code
    UNION ALL
    SELECT coalesce(CASE WHEN regexp_full_match(cost_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cost_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(cost_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(cost_date, '%d-%m-%Y')::DATE END), 0, 1, unnest(list_distinct(['LKR', s.currency]))
    FROM ad_spend a LEFT JOIN shops_clean s ON a.shop_id = s.shop_id
),
missing AS (
    SELECT base, day, sum(order_rows) AS order_rows, sum(ad_cost_rows) AS ad_cost_rows
    FROM needs n
    WHERE day IS NOT NULL AND base <> 'EUR' AND regexp_full_match(base, '[A-Za-z]{3}')
      AND NOT EXISTS (SELECT 1 FROM rates_clean r WHERE r.quote = 'EUR' AND r.base = n.base AND r.rate_date = n.day)
    GROUP BY 1, 2
)
SELECT base, min(day) AS start_date, max(day) AS end_date, sum(order_rows)::BIGINT AS order_rows, sum(ad_cost_rows)::BIGINT AS ad_cost_rows
FROM (SELECT *, day - row_number() OVER (PARTITION BY base ORDER BY day)::INT AS run FROM missing)
GROUP BY base, run
