-- One latest ad cost per day and shop, with a restatement flag.
SELECT date, shop_id, round(CASE WHEN regexp_full_match(advertising_costs, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(advertising_costs) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) AS advertising_costs_local_currency,
       source_file, loaded_at, n_texts > 1 AS restated
FROM (SELECT *, row_number() OVER (PARTITION BY date, shop_id ORDER BY loaded_at DESC, source_file DESC, advertising_costs DESC) AS rn,
             count(DISTINCT advertising_costs) OVER (PARTITION BY date, shop_id)
             + max(CASE WHEN advertising_costs IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY date, shop_id) AS n_texts
      FROM (SELECT coalesce(CASE WHEN regexp_full_match(cost_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cost_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(cost_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(cost_date, '%d-%m-%Y')::DATE END) AS date, shop_id, advertising_costs, source_file, loaded_at FROM ad_spend)
      WHERE date IS NOT NULL)
WHERE rn = 1
