WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        nullif(trim(COLUMNS(* EXCLUDE (date)), ' '), '') AS "\0"
    FROM price_raw
), judged AS (
    SELECT
        *,
        day || product_category || model_name IS NOT NULL AS has_product,
        has_product AND platform || condition || stock_status IS NOT NULL
            AND (sale_event IS NOT NULL OR 'None' IN (SELECT sale_event FROM source)) AS is_fact,
        date_diff(
            'month', min(day) OVER (PARTITION BY lower(product_category), lower(model_name)), day
        ) AS age
    FROM source
), mentions(table_name, category, name, day, is_fact, age) AS (
    SELECT 'dim_product', product_category, model_name, day, is_fact, age
    FROM judged WHERE has_product
    UNION ALL SELECT 'dim_platform', NULL, platform, NULL, is_fact, age FROM judged
    UNION ALL SELECT 'dim_condition', NULL, condition, NULL, is_fact, age FROM judged
    UNION ALL SELECT 'dim_stock_status', NULL, stock_status, NULL, is_fact, age FROM judged
    UNION ALL
    SELECT 'dim_sale_event', NULL, coalesce(sale_event, 'No Event'), NULL, false, 0 FROM judged
    UNION ALL
    SELECT 'dim_sale_event', NULL, coalesce(sale_event, 'None'), NULL, true, age
    FROM judged WHERE is_fact
), members AS (
    SELECT
        table_name, category, name,
        min(day) AS earliest,
        max(day) AS latest,
        count(*) FILTER (is_fact) AS uses,
        sum(age) FILTER (is_fact) AS ages
    FROM mentions
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT
    table_name,
    first(category ORDER BY uses DESC, category, name) AS product_category,
    first(name ORDER BY uses DESC, category, name) AS member_name,
    min(earliest) AS first_seen_date,
    max(latest) AS last_seen_date,
    count(*) AS merged_members,
    sum(uses)::BIGINT AS fact_rows,
    coalesce(sum(ages), 0)::BIGINT AS age_month_sum
FROM members
GROUP BY table_name, lower(category), lower(name)
