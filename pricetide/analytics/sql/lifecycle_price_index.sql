SELECT
    product_category,
    product_age_month,
    count(*) AS snapshot_count,
    (
        (sum(current_price_usd) * 10000000)::HUGEINT
        // nullif(sum(launch_price_usd) * 100, 0)::HUGEINT * 0.001
    )::DECIMAL(18, 2) AS price_index
FROM fact_price_snapshot JOIN dim_product USING (product_key)
WHERE product_age_month >= 0 AND current_price_usd IS NOT NULL AND launch_price_usd IS NOT NULL
GROUP BY ALL
