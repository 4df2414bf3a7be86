SELECT
    stock_status_name,
    count(*) AS snapshot_count,
    (count(*) * 100000 // sum(count(*)) OVER () * 0.001)::DECIMAL(10, 2) AS share_pct
FROM fact_price_snapshot JOIN dim_stock_status USING (stock_status_key)
GROUP BY stock_status_name
