WITH flagged AS (
    SELECT
        product_category,
        model_name,
        sale_event_name NOT IN ('None', 'No Event') AS in_event,
        (stock_status_name = 'Low Stock')::INT * 100000 AS is_low,
        (stock_status_name = 'Out of Stock')::INT * 100000 AS is_out
    FROM fact_price_snapshot
    JOIN dim_product USING (product_key)
    JOIN dim_sale_event USING (sale_event_key)
    JOIN dim_stock_status USING (stock_status_key)
)
SELECT
    product_category,
    model_name,
    count(*) FILTER (in_event) AS event_rows,
    count(*) FILTER (NOT in_event) AS non_event_rows,
    (sum(is_low) FILTER (in_event) // event_rows * 0.001)::DECIMAL(10, 2) AS event_low_stock_pct,
    (sum(is_low) FILTER (NOT in_event) // non_event_rows * 0.001)::DECIMAL(10, 2)
        AS non_event_low_stock_pct,
    (sum(is_out) FILTER (in_event) // event_rows * 0.001)::DECIMAL(10, 2) AS event_out_of_stock_pct,
    (sum(is_out) FILTER (NOT in_event) // non_event_rows * 0.001)::DECIMAL(10, 2)
        AS non_event_out_of_stock_pct,
    (
        (
            sum(is_low + is_out) FILTER (in_event) * non_event_rows
            - sum(is_low + is_out) FILTER (NOT in_event) * event_rows
        ) // (event_rows * non_event_rows) * 0.001
    )::DECIMAL(10, 2) AS pressure_lift_pp
FROM flagged
GROUP BY product_category, model_name
