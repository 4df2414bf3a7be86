SELECT
    product_category,
    (
        (sum(current_price_usd) * 10000000)::HUGEINT
        // nullif(sum(launch_price_usd) * 100, 0)::HUGEINT * 0.001
    )::DECIMAL(18, 2) AS price_index,
    (max(price_index) OVER () - price_index)::DECIMAL(18, 2) AS gap_to_best
FROM fact_price_snapshot JOIN dim_product USING (product_key)
WHERE product_age_month = 36 AND current_price_usd IS NOT NULL AND launch_price_usd IS NOT NULL
GROUP BY product_category
