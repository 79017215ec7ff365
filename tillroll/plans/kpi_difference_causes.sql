-- Per market, the KPI 1 gap between the policies split into its causes.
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
both_rules AS (
    SELECT o.market,
           coalesce(o.revenue_before_discount, 0)::DECIMAL(24,6) AS rev,
           coalesce(o.discount, 0)::DECIMAL(24,6) AS disc,
           l.rate AS local_rate, r.rate AS own_rate,
           CASE WHEN o.discount_currency_new = 'LKR' THEN l.rate ELSE 1 END AS aw_factor,
           coalesce(o.given_in <> 'EUR', true) AS needs_own
    FROM named o
    LEFT JOIN rates_clean l ON l.base = 'LKR' AND l.quote = 'EUR' AND l.rate_date = o.order_date
    LEFT JOIN rates_clean r ON r.quote = 'EUR' AND r.base = o.given_in AND r.rate_date = o.order_date
),
parts AS (
    SELECT market, rev, disc * aw_factor AS aw_disc, abs(disc) * aw_factor AS aw_abs,
           abs(disc) * CASE WHEN needs_own THEN own_rate ELSE 1 END AS c_disc,
           local_rate IS NOT NULL AS aw_kept, NOT (needs_own AND own_rate IS NULL) AS c_kept
    FROM both_rules
)
SELECT market,
       coalesce(sum(rev - aw_disc) FILTER (WHERE aw_kept), 0)::DOUBLE AS as_written_eur,
       coalesce(sum(rev - c_disc) FILTER (WHERE c_kept), 0)::DOUBLE AS corrected_eur,
       coalesce(sum(-(rev - aw_disc)) FILTER (WHERE aw_kept AND NOT c_kept), 0)::DOUBLE AS rows_dropped_eur,
       coalesce(sum(rev - c_disc) FILTER (WHERE c_kept AND NOT aw_kept), 0)::DOUBLE AS rows_added_eur,
       coalesce(sum(aw_disc - aw_abs) FILTER (WHERE aw_kept AND c_kept), 0)::DOUBLE AS discount_sign_eur,
       coalesce(sum(aw_abs - c_disc) FILTER (WHERE aw_kept AND c_kept), 0)::DOUBLE AS discount_conversion_eur
FROM parts GROUP BY market
