WITH days AS (
    SELECT
        product_category, model_name, platform, condition, date,
        bool_and(stock_status = 'Out of Stock') AS is_out
    FROM price_history
    WHERE COLUMNS('date|category|model|platform|condition|status') IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT
        *,
        count(*) FILTER (NOT is_out) OVER listing AS run,
        lead(date) OVER listing AS next_date
    FROM days
    WINDOW listing AS (PARTITION BY product_category, model_name, platform, condition ORDER BY date)
)
SELECT
    product_category, model_name, platform, condition,
    min(date) AS start_date,
    max(date) AS last_out_date,
    count(*) AS out_days,
    arg_max_null(next_date, date) AS restock_date,
    (restock_date - start_date)::INT AS days_to_restock
FROM runs
WHERE is_out
GROUP BY product_category, model_name, platform, condition, run
