-- Days with ad cost more than three standard deviations above the shop's mean.
WITH latest_costs AS (
    SELECT date, shop_id, round(CASE WHEN regexp_full_match(advertising_costs, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(advertising_costs) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) AS amount, source_file, loaded_at
    FROM (SELECT *, row_number() OVER (PARTITION BY date, shop_id ORDER BY loaded_at DESC, source_file DESC, advertising_costs DESC) AS rn
          FROM (SELECT coalesce(CASE WHEN regexp_full_match(cost_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cost_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(cost_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(cost_date, '%d-%m-%Y')::DATE END) AS date, shop_id, advertising_costs, source_file, loaded_at FROM ad_spend) WHERE date IS NOT NULL)
    WHERE rn = 1
)
SELECT shop_id, date, amount AS advertising_costs_local_currency, m AS shop_mean, sd AS shop_stddev, (amount::DOUBLE - m) / sd AS z
FROM (SELECT *, avg(amount::DOUBLE) OVER (PARTITION BY shop_id) AS m, stddev_pop(amount::DOUBLE) OVER (PARTITION BY shop_id) AS sd
      FROM latest_costs WHERE amount IS NOT NULL)
WHERE sd > 0 AND amount::DOUBLE > m + 3 * sd
