WITH delivered AS (
    SELECT trim(COLUMNS(*), ' '), true AS in_first_load FROM price_raw
    UNION ALL
    SELECT trim(COLUMNS(* EXCLUDE (delivered_at)), ' '), false FROM price_arrivals
), source AS (
    SELECT
        *,
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day
    FROM delivered
    WHERE in_first_load OR (
        coalesce(length(model_name), 0) <= 200
        AND greatest(
            0, length(product_category), length(platform), length(condition),
            length(sale_event), length(stock_status)
        ) <= 100
    )
), sightings AS (
    SELECT
        *,
        date_diff('month', min(day) OVER (PARTITION BY product_category, model_name), day) AS age,
        platform <> '' AND condition <> '' AND stock_status <> ''
            AND (sale_event <> '' OR 'None' IN (SELECT sale_event FROM source)) AS is_fact
    FROM source
    WHERE day IS NOT NULL AND product_category <> '' AND model_name <> ''
)
SELECT
    product_category,
    model_name,
    min(day) AS first_seen_date,
    max(day) AS last_seen_date,
    CASE
        WHEN NOT bool_or(in_first_load) THEN 'new'
        WHEN min(day) < min(day) FILTER (in_first_load) THEN 'widened'
        WHEN max(day) > max(day) FILTER (in_first_load) THEN 'widened'
        ELSE 'unchanged'
    END AS change_kind,
    count(*) FILTER (is_fact) AS fact_rows,
    coalesce(sum(age) FILTER (is_fact), 0)::BIGINT AS age_month_sum
FROM sightings
GROUP BY product_category, model_name
