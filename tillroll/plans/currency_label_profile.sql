-- Currency labels and their class under each policy.
SELECT discount_currency, count(*) AS order_rows,
       regexp_replace(discount_currency, '[^a-zA-Z0-9]', '', 'g') AS stripped,
       CASE WHEN regexp_matches(regexp_replace(discount_currency, '[^a-zA-Z0-9]', '', 'g'), '^local|LOCAL') THEN 'LKR' ELSE 'EUR' END AS as_written_class,
       CASE WHEN contains(lower(regexp_replace(discount_currency, '[^a-zA-Z0-9]', '', 'g')), 'local') THEN 'LOCAL' ELSE 'EUR' END AS corrected_class
FROM order_rows GROUP BY discount_currency
