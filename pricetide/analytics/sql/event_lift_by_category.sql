WITH totals AS (
    SELECT
        product_category,
        count(*) FILTER (sale_event_name NOT IN ('None', 'No Event')) AS event_rows,
        count(*) FILTER (sale_event_name IN ('None', 'No Event')) AS non_event_rows,
        (sum(discount_pct) FILTER (sale_event_name NOT IN ('None', 'No Event')) * 1000)::HUGEINT
            AS inside,
        (sum(discount_pct) FILTER (sale_event_name IN ('None', 'No Event')) * 1000)::HUGEINT
            AS outside
    FROM fact_price_snapshot
    JOIN dim_sale_event USING (sale_event_key)
    JOIN dim_product USING (product_key)
    WHERE discount_pct IS NOT NULL
    GROUP BY ALL
)
SELECT
    product_category,
    event_rows,
    non_event_rows,
    (inside // event_rows * 0.001)::DECIMAL(10, 2) AS event_discount_pct,
    (outside // non_event_rows * 0.001)::DECIMAL(10, 2) AS non_event_discount_pct,
    ((inside * non_event_rows - outside * event_rows) // (event_rows * non_event_rows) * 0.001)
        ::DECIMAL(18, 2) AS event_lift_pp
FROM totals
