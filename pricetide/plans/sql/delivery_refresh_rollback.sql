WITH source AS (
    SELECT
        delivered_at,
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        nullif(trim(COLUMNS(* EXCLUDE (delivered_at, date)), ' '), '') AS "\0"
    FROM price_arrivals
), days AS (
    SELECT
        delivered_at,
        unnest(generate_series(min(day), make_date(year(max(day)), 12, 31), INTERVAL 1 DAY)) AS day
    FROM source
    GROUP BY delivered_at
), stored (kind, label, model) AS (
    SELECT 'date', date_key::VARCHAR, '' FROM dim_date
    UNION SELECT 'product', product_category, model_name FROM dim_product
    UNION SELECT 'platform', platform_name, '' FROM dim_platform
    UNION SELECT 'condition', condition_name, '' FROM dim_condition
    UNION SELECT 'event', sale_event_name, '' FROM dim_sale_event
    UNION SELECT 'status', stock_status_name, '' FROM dim_stock_status
), wanted (delivered_at, kind, label, model) AS (
    SELECT delivered_at, 'date', day::DATE::VARCHAR, '' FROM days
    UNION SELECT delivered_at, 'product', product_category, model_name FROM source WHERE day NOTNULL
    UNION SELECT delivered_at, 'platform', platform, '' FROM source
    UNION SELECT delivered_at, 'condition', condition, '' FROM source
    UNION SELECT delivered_at, 'event', coalesce(sale_event, 'No Event'), '' FROM source
    UNION SELECT delivered_at, 'status', stock_status, '' FROM source
), unseen AS (
    FROM wanted ANTI JOIN stored USING (kind, label, model) WHERE label || model IS NOT NULL
), outcomes AS (
    SELECT
        delivered_at,
        CASE
            WHEN count(day) = 0 THEN 'no_valid_date'
            WHEN delivered_at IN (
                SELECT delivered_at FROM unseen WHERE length(label) > 100 OR length(model) > 200
            ) THEN 'label_too_long'
            ELSE 'committed'
        END AS status,
        count(*) AS source_rows
    FROM source
    GROUP BY delivered_at
), members (kind, since) AS (
    SELECT kind, TIMESTAMPTZ '-infinity' FROM stored
    UNION ALL
    SELECT kind, min(delivered_at)
    FROM unseen JOIN outcomes USING (delivered_at)
    WHERE status = 'committed'
    GROUP BY kind, label, model
)
SELECT
    outcomes.*,
    count(*) FILTER (kind = 'date') AS date_count,
    count(*) FILTER (kind = 'product') AS product_count,
    count(*) FILTER (kind = 'platform') AS platform_count,
    count(*) FILTER (kind = 'condition') AS condition_count,
    count(*) FILTER (kind = 'event') AS sale_event_count,
    count(*) FILTER (kind = 'status') AS stock_status_count
FROM outcomes LEFT JOIN members ON since <= delivered_at
GROUP BY ALL
