SELECT
    year, product_category, platform_name, sale_event_name,
    count(*) AS snapshot_count,
    count(DISTINCT product_key) AS product_count,
    ((sum(current_price_usd) * 1000)::HUGEINT // count(current_price_usd) * 0.001)::DECIMAL(18, 2)
        AS avg_price_usd,
    ((sum(discount_pct) * 1000)::HUGEINT // count(discount_pct) * 0.001)::DECIMAL(10, 2)
        AS avg_discount_pct,
    ((sum(rating) * 1000)::HUGEINT // count(rating) * 0.001)::DECIMAL(4, 2) AS avg_rating
FROM fact_price_snapshot
JOIN dim_date USING (date_key)
JOIN dim_product USING (product_key)
JOIN dim_platform USING (platform_key)
JOIN dim_sale_event USING (sale_event_key)
GROUP BY CUBE (year, product_category, platform_name, sale_event_name)
HAVING count(*) > 0
