WITH priced AS (
    SELECT
        product_category, model_name, platform, condition,
        date_trunc('month', date)::DATE AS month_start,
        ((sum(current_price_usd) * 200)::HUGEINT + count(*)) // (2 * count(*)) AS cents
    FROM price_history
    WHERE COLUMNS('date|category|model|platform|condition') IS NOT NULL AND current_price_usd > 0
    GROUP BY ALL
), carried AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM priced
)
SELECT
    product_category,
    month_start,
    count(*) AS listing_count,
    count(carried.cents) AS matched_listing_count,
    count(*) FILTER (priced.cents < carried.cents) AS cut_listing_count,
    (sum(priced.cents - carried.cents) * 100000 // sum(carried.cents) * 0.001)::DECIMAL(18, 2)
        AS matched_change_pct
FROM priced
LEFT JOIN carried USING (product_category, model_name, platform, condition, month_start)
GROUP BY ALL
