SELECT DISTINCT
    product_category,
    product_age_month,
    ((sum(discount_pct) OVER same_age * 1000)::HUGEINT // count(*) OVER same_age * 0.001)
        ::DECIMAL(10, 2) AS avg_discount_pct,
    count(*) OVER recent AS rolling_row_count,
    ((sum(discount_pct) OVER recent * 1000)::HUGEINT // rolling_row_count * 0.001)::DECIMAL(10, 2)
        AS rolling_discount_pct
FROM fact_price_snapshot JOIN dim_product USING (product_key)
WHERE product_age_month >= 0 AND discount_pct IS NOT NULL
WINDOW
    same_age AS (PARTITION BY product_category, product_age_month),
    recent AS (PARTITION BY product_category ORDER BY product_age_month RANGE 2 PRECEDING)
