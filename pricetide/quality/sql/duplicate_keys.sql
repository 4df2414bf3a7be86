WITH keys (table_name, constraint_kind, key_values) AS (
    SELECT 'dim_date', 'primary', list([date_key::VARCHAR]) FROM dim_date
    UNION ALL SELECT 'dim_product', 'primary', list([product_key::VARCHAR]) FROM dim_product
    UNION ALL SELECT 'dim_product', 'unique', list([product_category, model_name]) FROM dim_product
    UNION ALL SELECT 'dim_platform', 'primary', list([platform_key::VARCHAR]) FROM dim_platform
    UNION ALL SELECT 'dim_platform', 'unique', list([platform_name]) FROM dim_platform
    UNION ALL SELECT 'dim_condition', 'primary', list([condition_key::VARCHAR]) FROM dim_condition
    UNION ALL SELECT 'dim_condition', 'unique', list([condition_name]) FROM dim_condition
    UNION ALL SELECT 'dim_sale_event', 'primary', list([sale_event_key::VARCHAR])
        FROM dim_sale_event
    UNION ALL SELECT 'dim_sale_event', 'unique', list([sale_event_name]) FROM dim_sale_event
    UNION ALL SELECT 'dim_stock_status', 'primary', list([stock_status_key::VARCHAR])
        FROM dim_stock_status
    UNION ALL SELECT 'dim_stock_status', 'unique', list([stock_status_name]) FROM dim_stock_status
    UNION ALL SELECT 'fact_price_snapshot', 'primary', list([price_snapshot_key::VARCHAR])
        FROM fact_price_snapshot
), frequencies AS (
    SELECT *, coalesce(map_values(list_histogram(key_values)), []) AS counts FROM keys
)
SELECT
    table_name,
    constraint_kind,
    coalesce(len(key_values), 0) AS row_count,
    len(counts) AS distinct_keys,
    len([n FOR n IN counts IF n > 1]) AS repeated_keys,
    row_count - distinct_keys AS surplus_rows
FROM frequencies
