-- Raw category labels with a normalized form.
SELECT product_category, count(*) AS order_rows,
       CASE WHEN n = '' OR n = 'nan' THEN NULL ELSE n END AS normalized
FROM (SELECT product_category, lower(regexp_replace(regexp_replace(replace(product_category, '_', ' '), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS n FROM order_rows)
GROUP BY product_category, n
