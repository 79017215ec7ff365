-- One row per file row of the raw order table.
SELECT DISTINCT ON (source_file, source_row) order_date, year, month, day, shop_id, customer_id, product_category,
       revenue_before_discount, discount, discount_currency, source_file::VARCHAR AS source_file, source_row, loaded_at
FROM order_rows
