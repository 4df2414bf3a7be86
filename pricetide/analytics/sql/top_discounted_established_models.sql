SELECT
    concat(product_category, ' - ', model_name) AS model_label,
    product_category,
    model_name,
    count(discount_pct) AS observation_count,
    ((sum(discount_pct) * 1000)::HUGEINT // count(discount_pct) * 0.001)::DECIMAL(10, 2)
        AS avg_discount_pct,
    dense_rank() OVER (ORDER BY avg_discount_pct DESC)::INT AS discount_rank
FROM price_history
GROUP BY product_category, model_name
HAVING count(discount_pct) >= 100
QUALIFY discount_rank <= 10
