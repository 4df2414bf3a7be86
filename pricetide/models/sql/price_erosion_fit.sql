WITH points AS (
    SELECT
        product_category,
        condition_name,
        product_age_month AS age,
        ln(current_price_usd / launch_price_usd) AS log_ratio
    FROM fact_price_snapshot
    JOIN dim_product USING (product_key)
    JOIN dim_condition USING (condition_key)
    WHERE product_age_month >= 0 AND current_price_usd > 0 AND launch_price_usd > 0
)
SELECT
    product_category,
    condition_name,
    count(*) AS row_count,
    if(min(age) < max(age), 100 * exp(regr_intercept(log_ratio, age)), NULL) AS initial_price_index,
    if(min(age) < max(age), exp(regr_slope(log_ratio, age)), NULL) AS monthly_retention,
    initial_price_index * monthly_retention ** 36 AS price_index_at_36
FROM points
GROUP BY product_category, condition_name
