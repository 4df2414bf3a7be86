WITH products AS (
    SELECT
        product_category,
        model_name,
        count(*) AS snapshot_count,
        ((sum(current_price_usd) * 1000)::HUGEINT // count(current_price_usd) * 0.001)
            ::DECIMAL(18, 2) AS avg_price_usd
    FROM fact_price_snapshot JOIN dim_product USING (product_key)
    WHERE current_price_usd IS NOT NULL
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY avg_price_usd DESC, product_category, model_name)::INT
        AS price_rank,
    *
FROM products
QUALIFY price_rank <= 10
