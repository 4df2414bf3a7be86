WITH arrived AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        trim(COLUMNS('product_category|model_name'), ' ')
    FROM price_arrivals
), moved AS (
    SELECT
        product_key, product_category, model_name,
        first_seen_date AS old_first_seen_date,
        min(day) AS new_first_seen_date
    FROM arrived JOIN dim_product USING (product_category, model_name)
    GROUP BY ALL
    HAVING min(day) < coalesce(first_seen_date, DATE 'infinity')
)
SELECT
    moved.*,
    date_diff('month', new_first_seen_date, old_first_seen_date)::INT AS month_shift,
    count(price_snapshot_key) AS fact_rows,
    count(date_key) FILTER (
        product_age_month IS DISTINCT FROM date_diff('month', new_first_seen_date, date_key)
    ) AS restated_rows
FROM moved LEFT JOIN fact_price_snapshot USING (product_key)
GROUP BY ALL
