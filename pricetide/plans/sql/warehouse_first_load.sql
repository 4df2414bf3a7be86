WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        nullif(trim(COLUMNS(* EXCLUDE (date)), ' '), '') AS "\0"
    FROM price_raw
), counts AS (
    SELECT
        make_date(year(max(day)), 12, 31) - min(day) + 1 AS dim_date,
        count(DISTINCT [product_category, model_name])
            FILTER (day || product_category || model_name IS NOT NULL) AS dim_product,
        count(DISTINCT platform) AS dim_platform,
        count(DISTINCT condition) AS dim_condition,
        count(DISTINCT coalesce(sale_event, 'No Event')) AS dim_sale_event,
        count(DISTINCT stock_status) AS dim_stock_status,
        count(day || product_category || model_name || platform || condition || stock_status)
            FILTER (sale_event IS NOT NULL OR 'None' IN (SELECT sale_event FROM source))
            AS fact_price_snapshot,
        count(*) AS price_raw
    FROM source
)
UNPIVOT counts ON COLUMNS(*) INTO NAME table_name VALUE row_count
