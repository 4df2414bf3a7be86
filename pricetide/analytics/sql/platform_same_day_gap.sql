WITH offers AS (
    SELECT date, product_category, model_name, condition, platform, min(current_price_usd) AS price
    FROM price_history
    WHERE current_price_usd > 0
    GROUP BY ALL
), pairs AS (
    SELECT product_category, model_name, condition, one.price - other.price AS gap
    FROM offers AS one JOIN offers AS other USING (date, product_category, model_name, condition)
    WHERE one.platform = 'Amazon' AND other.platform = 'Flipkart'
)
SELECT
    product_category,
    condition,
    count(*) AS pair_count,
    count(DISTINCT model_name) AS model_count,
    count(*) FILTER (gap < 0) AS amazon_cheaper_count,
    count(*) FILTER (gap > 0) AS flipkart_cheaper_count,
    count(*) FILTER (gap = 0) AS equal_count,
    ((sum(gap) * 1000)::HUGEINT // count(gap) * 0.001)::DECIMAL(18, 2) AS avg_gap_usd
FROM pairs
GROUP BY ALL
