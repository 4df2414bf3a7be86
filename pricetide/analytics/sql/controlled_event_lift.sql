WITH cells AS (
    SELECT
        product_category, model_name, platform, condition, sale_event,
        date_trunc('month', date) AS month,
        round((sum(discount_pct) * 10000000)::HUGEINT // count(*) * 0.1)::HUGEINT AS millionths
    FROM price_history
    WHERE COLUMNS('date|category|model|platform|condition|event|discount') IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        max(millionths) FILTER (sale_event = 'None')
            OVER (PARTITION BY product_category, model_name, platform, condition, month) AS baseline
    FROM cells
    QUALIFY sale_event <> 'None' AND baseline IS NOT NULL
)
SELECT
    product_category,
    sale_event,
    count(*) AS matched_comparison_count,
    count(DISTINCT model_name) AS matched_model_count,
    (sum(millionths) // count(*) * 0.000001)::DECIMAL(10, 2) AS event_avg_discount_pct,
    (sum(baseline) // count(*) * 0.000001)::DECIMAL(10, 2) AS baseline_avg_discount_pct,
    (sum(millionths - baseline) // count(*) * 0.000001)::DECIMAL(10, 2) AS controlled_event_lift_pp
FROM compared
GROUP BY ALL
