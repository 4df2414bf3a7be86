WITH judged AS (
    SELECT
        trim(product_category, ' ') AS product_category,
        current_price_usd AS price,
        CASE
            WHEN price <= 0 THEN 'free'
            WHEN launch_price_usd > 0 AND price - launch_price_usd > launch_price_usd THEN 'high'
        END AS defect,
        CASE WHEN defect IS NULL THEN price END AS plausible_price
    FROM price_history
    WHERE current_price_usd IS NOT NULL
)
SELECT
    product_category,
    count(*) AS priced_rows,
    count(*) FILTER (defect = 'free') AS free_rows,
    count(*) FILTER (defect = 'high') AS inflated_rows,
    ((sum(price) * 1000)::HUGEINT // count(price) * 0.001)::DECIMAL(18, 2) AS avg_price_usd,
    ((sum(plausible_price) * 1000)::HUGEINT // count(plausible_price) * 0.001)::DECIMAL(18, 2)
        AS plausible_avg_price_usd
FROM judged
GROUP BY product_category
