SELECT 'dim_date' AS table_name, false AS created, count(*) AS row_count FROM dim_date
UNION ALL
SELECT 'dim_product', false, count(*) FROM dim_product
UNION ALL
SELECT
    unnest([
        'dim_platform', 'dim_condition', 'dim_sale_event', 'dim_stock_status', 'fact_price_snapshot'
    ]),
    true, 0
