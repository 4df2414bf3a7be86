WITH days AS (
    SELECT
        trim(COLUMNS('category|model'), ' '),
        date,
        ((sum(discount_pct) * 1000)::HUGEINT // count(discount_pct) * 0.001)::DECIMAL(10, 2)
            AS discount
    FROM price_history
    GROUP BY ALL
), products AS (
    SELECT
        product_category,
        threshold_pct,
        date_diff('month', min(date), min(date) FILTER (discount >= threshold_pct)) AS months
    FROM (SELECT *, unnest([10, 20, 30, 40]) AS threshold_pct FROM days)
    GROUP BY product_category, model_name, threshold_pct
)
SELECT
    product_category,
    threshold_pct,
    count(*) AS model_count,
    count(months) AS reached_model_count,
    count(*) FILTER (months = 0) AS first_month_model_count,
    median(months)::DECIMAL(10, 1) AS median_months
FROM products
GROUP BY ALL
