SELECT
    ['01. 0-6 Months', '02. 7-12 Months', '03. 13-24 Months', '04. 25-36 Months', '05. 37+ Months']
        [1 + (age > 6)::INT + (age > 12)::INT + (age > 24)::INT + (age > 36)::INT]
            AS product_age_bucket,
    count(*) AS snapshot_count,
    ((sum(discount_pct) * 1000)::HUGEINT // count(discount_pct) * 0.001)::DECIMAL(10, 2)
        AS avg_discount_pct,
    ((sum(current_price_usd) * 1000)::HUGEINT // count(current_price_usd) * 0.001)::DECIMAL(18, 2)
        AS avg_price_usd
FROM (SELECT *, product_age_month AS age FROM fact_price_snapshot)
WHERE age >= 0
GROUP BY ALL
