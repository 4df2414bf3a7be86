UNPIVOT (
    SELECT
        (SELECT count(*) FROM dim_date) AS dim_date,
        (SELECT count(*) FROM dim_product) AS dim_product,
        (SELECT count(*) FROM dim_platform) AS dim_platform,
        (SELECT count(*) FROM dim_condition) AS dim_condition,
        (SELECT count(*) FROM dim_sale_event) AS dim_sale_event,
        (SELECT count(*) FROM dim_stock_status) AS dim_stock_status
) ON COLUMNS(*) INTO NAME table_name VALUE row_count
