SELECT
    year,
    quarter_number,
    count(*) AS snapshot_count,
    ((sum(current_price_usd) * 1000)::HUGEINT // count(current_price_usd) * 0.001)::DECIMAL(18, 2)
        AS avg_price_usd,
    ((sum(discount_pct) * 1000)::HUGEINT // count(discount_pct) * 0.001)::DECIMAL(10, 2)
        AS avg_discount_pct
FROM fact_price_snapshot JOIN dim_date USING (date_key)
GROUP BY ALL
