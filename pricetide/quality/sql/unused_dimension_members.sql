SELECT
    'dim_product' AS table_name,
    product_key AS member_key,
    product_category || ' - ' || model_name AS member_name
FROM dim_product ANTI JOIN fact_price_snapshot USING (product_key)
UNION ALL
SELECT 'dim_platform', platform_key, platform_name
FROM dim_platform ANTI JOIN fact_price_snapshot USING (platform_key)
UNION ALL
SELECT 'dim_condition', condition_key, condition_name
FROM dim_condition ANTI JOIN fact_price_snapshot USING (condition_key)
UNION ALL
SELECT 'dim_sale_event', sale_event_key, sale_event_name
FROM dim_sale_event ANTI JOIN fact_price_snapshot USING (sale_event_key)
UNION ALL
SELECT 'dim_stock_status', stock_status_key, stock_status_name
FROM dim_stock_status ANTI JOIN fact_price_snapshot USING (stock_status_key)
