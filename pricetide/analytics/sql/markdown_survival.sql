WITH days AS (
    SELECT
        product_category, model_name, date,
        sum(discount_pct) >= 19.995 * count(discount_pct) AS reached
    FROM price_history
    WHERE COLUMNS('date|category|model') IS NOT NULL
    GROUP BY ALL
), products AS (
    SELECT
        product_category,
        bool_or(reached) IS TRUE AS ever_reached,
        date_diff('month', min(date), coalesce(min(date) FILTER (reached), max(date))) AS duration,
        count(*) OVER (PARTITION BY product_category ORDER BY duration DESC) AS at_risk
    FROM days
    GROUP BY product_category, model_name
)
SELECT
    product_category,
    duration::INT AS age_month,
    at_risk,
    count(*) FILTER (ever_reached) AS marked_down,
    count(*) FILTER (NOT ever_reached) AS censored,
    product(1 - marked_down / at_risk) OVER (PARTITION BY product_category ORDER BY duration)
        AS surviving_share
FROM products
GROUP BY product_category, duration, at_risk
