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
), campaigns AS (
    SELECT
        sale_event,
        count(*) AS cell_count,
        (sum(millionths - baseline) // count(*) * 0.000001)::DECIMAL(10, 2) AS lift
    FROM compared
    GROUP BY product_category, sale_event
), events AS (
    SELECT
        sale_event,
        (sum(discount_pct) * 1000)::HUGEINT AS total,
        count(discount_pct) AS n,
        max(total) FILTER (sale_event = 'None') OVER () AS ordinary_total,
        max(n) FILTER (sale_event = 'None') OVER () AS ordinary_n
    FROM price_history
    GROUP BY sale_event
)
SELECT
    sale_event,
    count(*) AS category_count,
    sum(cell_count)::BIGINT AS matched_comparison_count,
    ((sum(lift) * 1000)::HUGEINT // count(lift) * 0.001)::DECIMAL(18, 2) AS controlled_lift_pp,
    max((total * ordinary_n - ordinary_total * n) // (n * ordinary_n) * 0.001)::DECIMAL(18, 2)
        AS raw_lift_pp,
    (raw_lift_pp - controlled_lift_pp)::DECIMAL(18, 2) AS mix_effect_pp
FROM campaigns JOIN events USING (sale_event)
GROUP BY sale_event
