WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        nullif(trim(COLUMNS(* EXCLUDE (date)), ' '), '') AS "\0"
    FROM price_raw
), products AS (
    SELECT product_category, model_name, min(day) AS first_day, max(day) AS last_day
    FROM source
    WHERE day IS NOT NULL AND product_category IS NOT NULL AND model_name IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT
        unnest(generate_series(min(day), make_date(year(max(day)), 12, 31), INTERVAL 1 DAY)) AS day
    FROM source
), members (table_name, member, is_stored) AS (
    SELECT 'dim_date', [date_key::VARCHAR], true FROM dim_date
    UNION SELECT 'dim_product', [product_category, model_name], true FROM dim_product
    UNION SELECT 'dim_platform', [platform_name], true FROM dim_platform
    UNION SELECT 'dim_condition', [condition_name], true FROM dim_condition
    UNION SELECT 'dim_sale_event', [sale_event_name], true FROM dim_sale_event
    UNION SELECT 'dim_stock_status', [stock_status_name], true FROM dim_stock_status
    UNION SELECT 'dim_date', [day::DATE::VARCHAR], false FROM days
    UNION SELECT 'dim_product', [product_category, model_name], false FROM products
    UNION SELECT 'dim_platform', [platform], false FROM source WHERE platform IS NOT NULL
    UNION SELECT 'dim_condition', [condition], false FROM source WHERE condition IS NOT NULL
    UNION SELECT 'dim_sale_event', [coalesce(sale_event, 'No Event')], false FROM source
    UNION SELECT 'dim_stock_status', [stock_status], false FROM source WHERE stock_status NOTNULL
), widened AS (
    SELECT count(*) AS products
    FROM dim_product JOIN products USING (product_category, model_name)
    WHERE (first_seen_date <= first_day AND last_seen_date >= last_day) IS NOT TRUE
)
SELECT
    table_name,
    count(*) FILTER (is_stored) AS rows_before,
    count(DISTINCT member) - rows_before AS rows_inserted,
    if(table_name = 'dim_product', (FROM widened), 0) AS rows_updated,
    count(DISTINCT member) AS rows_after
FROM members
GROUP BY table_name
