WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        trim(COLUMNS('product_category|model_name'), ' ')
    FROM price_raw
), seen AS (
    SELECT product_category, model_name, min(day) AS first_day, max(day) AS last_day
    FROM source
    WHERE day IS NOT NULL AND product_category <> '' AND model_name <> ''
    GROUP BY ALL
), merged AS (
    SELECT
        *,
        least(first_seen_date, first_day) AS widened_first,
        greatest(last_seen_date, last_day) AS widened_last,
        coalesce(max(product_key) OVER (), 0) + row_number() OVER (
            PARTITION BY product_key ORDER BY product_category, model_name
        ) AS next_key,
        TIMESTAMPTZ '2026-02-01 00:00:00+00' AS run_time
    FROM dim_product FULL JOIN seen USING (product_category, model_name)
)
SELECT
    coalesce(product_key, next_key) AS product_key,
    product_category,
    model_name,
    widened_first AS first_seen_date,
    widened_last AS last_seen_date,
    coalesce(created_at, run_time) AS created_at,
    CASE
        WHEN product_key IS NULL THEN NULL
        WHEN widened_first IS DISTINCT FROM first_seen_date THEN run_time
        WHEN widened_last IS DISTINCT FROM last_seen_date THEN run_time
        ELSE updated_at
    END AS updated_at
FROM merged
