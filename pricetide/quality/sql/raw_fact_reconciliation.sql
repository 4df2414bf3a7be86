WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        trim(COLUMNS(* EXCLUDE (date)), ' ')
    FROM price_raw
), events AS (
    SELECT sale_event FROM source UNION SELECT sale_event_name FROM dim_sale_event
)
SELECT
    count(*) AS raw_row_count,
    count(day) FILTER (
        '' NOT IN (product_category, model_name, platform, condition, stock_status)
        AND (sale_event <> '' OR 'None' IN (FROM events))
    ) AS fact_row_count,
    count(*) - count(day) FILTER (
        '' NOT IN (product_category, model_name, platform, condition, stock_status)
        AND (sale_event <> '' OR 'None' IN (FROM events))
    ) AS lost_row_count,
    count(day) FILTER (
        product_key IS NOT NULL
        AND platform IN (SELECT platform_name FROM dim_platform)
        AND condition IN (SELECT condition_name FROM dim_condition)
        AND if(sale_event <> '', sale_event, 'None') IN (SELECT sale_event_name FROM dim_sale_event)
        AND stock_status IN (SELECT stock_status_name FROM dim_stock_status)
    ) AS stale_fact_row_count
FROM source LEFT JOIN dim_product USING (product_category, model_name)
