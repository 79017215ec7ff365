-- Cleansed ad_costs rows, one per raw ad spend row.
WITH costs_clean AS (
    SELECT coalesce(CASE WHEN regexp_full_match(cost_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cost_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(cost_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(cost_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(cost_date, '%d-%m-%Y')::DATE END) AS date, shop_id, round(CASE WHEN regexp_full_match(advertising_costs, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN try_cast(trim(advertising_costs) AS DECIMAL(38,18)) END, 6)::DECIMAL(18,6) AS advertising_costs_local_currency
    FROM ad_spend
)
SELECT * FROM costs_clean
