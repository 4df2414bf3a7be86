WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS date_key,
        trim(COLUMNS(* EXCLUDE (date)), ' ')
    FROM price_raw
), products AS (
    SELECT DISTINCT ON (product_category, model_name) * FROM dim_product ORDER BY product_key
), platforms AS (
    SELECT DISTINCT ON (platform_name) * FROM dim_platform ORDER BY platform_key
), conditions AS (
    SELECT DISTINCT ON (condition_name) * FROM dim_condition ORDER BY condition_key
), events AS (
    SELECT DISTINCT ON (sale_event_name) * FROM dim_sale_event ORDER BY sale_event_key
), statuses AS (
    SELECT DISTINCT ON (stock_status_name) * FROM dim_stock_status ORDER BY stock_status_key
)
SELECT
    date_key, product_key, platform_key, condition_key, sale_event_key, stock_status_key,
    date_diff('month', first_seen_date, date_key)::INT AS product_age_month,
    try_cast(regexp_extract(COLUMNS('_price_'), '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(18, 2)),
    try_cast(regexp_extract(discount_pct, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(10, 2))
        AS discount_pct,
    try_cast(regexp_extract(rating, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(4, 2)) AS rating,
    try_cast(regexp_extract(reviews_count, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS reviews_count
FROM source
JOIN products USING (product_category, model_name)
JOIN platforms ON platform_name = platform
JOIN conditions ON condition_name = condition
JOIN events ON sale_event_name = if(sale_event <> '', sale_event, 'None')
JOIN statuses ON stock_status_name = stock_status
WHERE date_key IS NOT NULL
