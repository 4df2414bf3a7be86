WITH sides AS (
    SELECT
        product_category,
        condition,
        platform,
        ((sum(current_price_usd) * 1000)::HUGEINT // count(current_price_usd) * 0.001)
            ::DECIMAL(18, 2) AS price,
        ((sum(discount_pct) * 1000)::HUGEINT // count(discount_pct) * 0.001)::DECIMAL(10, 2)
            AS discount,
        count(*) AS observations
    FROM price_history
    GROUP BY ALL
)
SELECT
    product_category,
    condition,
    (max(price) FILTER (platform = 'Amazon'))::DECIMAL(10, 2) AS amazon_avg_price,
    (max(price) FILTER (platform = 'Flipkart'))::DECIMAL(10, 2) AS flipkart_avg_price,
    max(discount) FILTER (platform = 'Amazon') AS amazon_avg_discount_pct,
    max(discount) FILTER (platform = 'Flipkart') AS flipkart_avg_discount_pct,
    max(if(platform = 'Amazon', observations, 0)) AS amazon_count,
    max(if(platform = 'Flipkart', observations, 0)) AS flipkart_count
FROM sides
GROUP BY ALL
