SELECT
    count(*) AS snapshot_count,
    count(*) FILTER (sale_event_name NOT IN ('None', 'No Event')) AS event_rows,
    (event_rows * 100000 // nullif(snapshot_count, 0) * 0.001)::DECIMAL(10, 2) AS event_coverage_pct
FROM fact_price_snapshot JOIN dim_sale_event USING (sale_event_key)
