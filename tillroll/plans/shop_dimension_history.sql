-- Versions of each shop's name and currency.
SELECT shop_id, shop_name, local_currency, exported_at AS valid_from,
       lead(exported_at) OVER (PARTITION BY shop_id ORDER BY exported_at) AS valid_to,
       lead(exported_at) OVER (PARTITION BY shop_id ORDER BY exported_at) IS NULL AS is_current
FROM (SELECT *, lag(shop_name) OVER w AS pn, lag(local_currency) OVER w AS pc, row_number() OVER w AS rn
      FROM (SELECT DISTINCT shop_id, shop_name, local_currency, exported_at FROM shop_list)
      WINDOW w AS (PARTITION BY shop_id ORDER BY exported_at))
WHERE rn = 1 OR shop_name IS DISTINCT FROM pn OR local_currency IS DISTINCT FROM pc
