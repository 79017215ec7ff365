-- Net revenue per category, less the ad costs shared among a shop's categories by their revenue of the month.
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
named AS (
    SELECT o.*, s.market, s.currency, CASE WHEN o.is_local THEN s.currency ELSE coalesce(b.base, 'EUR') END AS given_in
    FROM orders_clean o
    JOIN shops_clean s ON o.shop_id = s.shop_id
    LEFT JOIN (SELECT DISTINCT base FROM rates_clean) b ON b.base = o.label_code
),
enriched AS (
    SELECT n.*,
           CASE WHEN product_category = 'NaN' THEN 'Not_Defined' ELSE product_category END AS category,
           CASE WHEN given_in = 'EUR' THEN 1 ELSE r.rate END AS applied_rate
    FROM named n
    LEFT JOIN rates_clean r ON r.quote = 'EUR' AND r.base = given_in AND r.rate_date = order_date
    WHERE coalesce(given_in = 'EUR', false) OR r.rate IS NOT NULL
),
fact AS (
    SELECT *, revenue_before_discount::DECIMAL(24,6) AS gross,
           abs(coalesce(discount, 0))::DECIMAL(24,6) * applied_rate AS disc_eur,
           revenue_before_discount::DECIMAL(24,6) - abs(coalesce(discount, 0))::DECIMAL(24,6) * applied_rate AS net
    FROM enriched
),
latest_costs AS (
    SELECT date, shop_id, round(CASE WHEN regexp_full_match(advertising_costs, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(advertising_costs) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) AS amount, source_file, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY date, shop_id ORDER BY loaded_at DESC, source_file DESC, advertising_costs DESC) AS rn
          FROM (SELECT coalesce(CASE WHEN regexp_full_match(cost_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cost_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(cost_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(cost_date, '%d-%m-%Y')::DATE END) AS date, shop_id, advertising_costs, source_file, loaded_at FROM ad_spend) WHERE date IS NOT NULL)
    WHERE rn = 1
),
conv_costs AS (
    SELECT c.date, c.shop_id, s.market, c.amount::DECIMAL(24,6) * CASE WHEN s.currency = 'EUR' THEN 1 ELSE r.rate END AS cost_eur
    FROM latest_costs c JOIN shops_clean s ON c.shop_id = s.shop_id
    LEFT JOIN rates_clean r ON r.quote = 'EUR' AND r.base = s.currency AND r.rate_date = c.date
    WHERE c.amount IS NOT NULL AND (s.currency = 'EUR' OR r.rate IS NOT NULL)
),
labelled AS (
    SELECT *, CASE WHEN n NOT IN ('', 'nan', 'not defined') THEN n END AS label
    FROM (SELECT *, lower(regexp_replace(regexp_replace(replace(category, '_', ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n FROM fact)
),
monthly_costs AS (SELECT shop_id, date_trunc('month', date) AS month, sum(cost_eur)::DOUBLE AS cost FROM conv_costs GROUP BY 1, 2),
bearing AS (SELECT shop_id, date_trunc('month', order_date) AS month, label, sum(gross)::DOUBLE AS gross FROM labelled GROUP BY 1, 2, 3 HAVING sum(gross) > 0),
all_bearing AS (SELECT shop_id, month, sum(gross) AS total FROM bearing GROUP BY 1, 2),
parts AS (
    SELECT label, 0 AS net, cost * gross / total AS cost FROM monthly_costs JOIN bearing USING (shop_id, month) JOIN all_bearing USING (shop_id, month)
    UNION ALL
    SELECT NULL, 0, cost FROM monthly_costs ANTI JOIN all_bearing USING (shop_id, month)
    UNION ALL
    SELECT label, (coalesce(sum(gross), 0) - coalesce(sum(disc_eur), 0))::DOUBLE, 0 FROM labelled GROUP BY label
)
SELECT label AS category, sum(net) AS net_revenue_eur, sum(cost) AS ad_cost_eur, sum(net) - sum(cost) AS result_eur
FROM parts GROUP BY label
