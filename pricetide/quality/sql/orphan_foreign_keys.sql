SELECT
    'date_key' AS foreign_key,
    count(date_key) AS row_count,
    count(DISTINCT date_key) AS missing_key_count
FROM fact_price_snapshot ANTI JOIN dim_date USING (date_key)
UNION ALL
SELECT 'product_key', count(product_key), count(DISTINCT product_key)
FROM fact_price_snapshot ANTI JOIN dim_product USING (product_key)
UNION ALL
SELECT 'platform_key', count(platform_key), count(DISTINCT platform_key)
FROM fact_price_snapshot ANTI JOIN dim_platform USING (platform_key)
UNION ALL
SELECT 'condition_key', count(condition_key), count(DISTINCT condition_key)
FROM fact_price_snapshot ANTI JOIN dim_condition USING (condition_key)
UNION ALL
SELECT 'sale_event_key', count(sale_event_key), count(DISTINCT sale_event_key)
FROM fact_price_snapshot ANTI JOIN dim_sale_event USING (sale_event_key)
UNION ALL
SELECT 'stock_status_key', count(stock_status_key), count(DISTINCT stock_status_key)
FROM fact_price_snapshot ANTI JOIN dim_stock_status USING (stock_status_key)
