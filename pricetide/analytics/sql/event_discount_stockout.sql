SELECT
    product_category,
    sale_event,
    ((sum(discount_pct) * 1000)::HUGEINT // count(discount_pct) * 0.001)::DECIMAL(10, 2)
        AS avg_discount_pct,
    (count(*) FILTER (stock_status = 'Out of Stock') * 100000 // count(*) * 0.001)::DECIMAL(10, 2)
        AS out_of_stock_rate_pct
FROM price_history
GROUP BY ALL
