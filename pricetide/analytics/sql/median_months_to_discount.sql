WITH days AS (
    SELECT
        product_category, model_name, date,
        sum(discount_pct) >= 19.995 * count(discount_pct) AS reached
    FROM price_history
    GROUP BY ALL
), products AS (
    SELECT date_diff('month', min(date), min(date) FILTER (reached)) AS months
    FROM days
    GROUP BY product_category, model_name
)
SELECT
    count(*) AS model_count,
    count(months) AS reached_model_count,
    count(*) FILTER (months = 0) AS first_month_model_count,
    median(months)::DECIMAL(10, 1) AS median_months
FROM products
