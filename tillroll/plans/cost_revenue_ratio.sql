-- KPI 3 under the historical rules.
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
lkr AS (SELECT rate_date, rate FROM rates_clean WHERE base = 'LKR' AND quote = 'EUR'),
per_cat AS (
    SELECT o.product_category,
           sum(CASE WHEN o.discount_currency_new = 'EUR' THEN o.discount END) AS discount_sum,
           sum(o.revenue_before_discount) - sum(CASE WHEN o.discount_currency_new = 'EUR' THEN o.discount END) AS total_revenue
    FROM orders_clean o JOIN lkr l ON o.order_date = l.rate_date
    GROUP BY o.product_category
),
costs_clean AS (
    SELECT coalesce(CASE WHEN regexp_full_match(cost_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cost_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(cost_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(cost_date, '%d-%m-%Y')::DATE END) AS date, shop_id, round(CASE WHEN regexp_full_match(advertising_costs, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(advertising_costs) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) AS advertising_costs_local_currency
    FROM ad_spend
)
SELECT CASE WHEN n = 0 THEN NULL ELSE (d + a)::DOUBLE / n::DOUBLE END AS crr
FROM (SELECT -sum(discount_sum) AS d, sum(total_revenue) AS n FROM per_cat),
     (SELECT sum(c.advertising_costs_local_currency::DECIMAL(24,6) * l.rate) AS a FROM costs_clean c JOIN lkr l ON c.date = l.rate_date)
