-- Euro ad cost per market and month.
WITH shops_clean AS (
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
)
SELECT market, date_trunc('month', date)::DATE AS month, sum(cost_eur)::DOUBLE AS ad_cost_eur, count(*) AS shop_days
FROM conv_costs GROUP BY 1, 2
