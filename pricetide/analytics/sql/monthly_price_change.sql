SELECT
    product_category,
    date_trunc('month', date)::DATE AS month_start,
    ((sum(current_price_usd) * 1000)::HUGEINT // count(current_price_usd) * 0.001)::DECIMAL(10, 2)
        AS avg_current_price_usd,
    ((sum(discount_pct) * 1000)::HUGEINT // count(discount_pct) * 0.001)::DECIMAL(10, 2)
        AS avg_discount_pct,
    (
        ((avg_current_price_usd - lag(avg_current_price_usd) OVER months) * 100)::HUGEINT * 100000
        // nullif(lag(avg_current_price_usd) OVER months * 100, 0)::HUGEINT * 0.001
    )::DECIMAL(10, 2) AS price_mom_pct,
    (avg_discount_pct - lag(avg_discount_pct) OVER months)::DECIMAL(10, 2) AS discount_mom_change_pp
FROM price_history
GROUP BY product_category, month_start
WINDOW months AS (PARTITION BY product_category ORDER BY month_start NULLS FIRST)
