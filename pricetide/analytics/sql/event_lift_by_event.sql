WITH totals AS (
    SELECT
        CASE WHEN sale_event_name NOT IN ('None', 'No Event') THEN sale_event_name END AS campaign,
        count(*) AS n,
        (sum(discount_pct) * 1000)::HUGEINT AS total
    FROM fact_price_snapshot JOIN dim_sale_event USING (sale_event_key)
    WHERE discount_pct IS NOT NULL
    GROUP BY ALL
)
SELECT
    inside.campaign AS sale_event_name,
    inside.n AS event_rows,
    (inside.total // inside.n * 0.001)::DECIMAL(10, 2) AS event_discount_pct,
    (outside.total // outside.n * 0.001)::DECIMAL(10, 2) AS non_event_discount_pct,
    ((inside.total * outside.n - outside.total * inside.n) // (inside.n * outside.n) * 0.001)
        ::DECIMAL(18, 2) AS event_lift_pp,
    (max(event_lift_pp) OVER () - event_lift_pp)::DECIMAL(18, 2) AS gap_to_best_pp
FROM totals AS inside LEFT JOIN totals AS outside ON outside.campaign IS NULL
WHERE inside.campaign IS NOT NULL
