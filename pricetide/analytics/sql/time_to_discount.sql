WITH days AS (
    SELECT
        product_category, model_name, date,
        sum(discount_pct) >= 19.995 * count(discount_pct) AS reached
    FROM price_history
    GROUP BY ALL
)
SELECT
    product_category,
    model_name,
    min(date) AS first_seen_date,
    min(date) FILTER (reached) AS first_20pct_discount_date,
    (first_20pct_discount_date - first_seen_date)::INT AS day_to_20pct_discount,
    date_diff('month', first_seen_date, first_20pct_discount_date)::INT AS month_to_20pct_discount,
    if(day_to_20pct_discount >= 0, 'Reached 20%', 'Never reached 20% Discount') AS markdown_status
FROM days
GROUP BY product_category, model_name
