WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        trim(COLUMNS('product_category|model_name'), ' ')
    FROM price_raw
)
SELECT product_category, model_name, min(day) AS first_seen_date, max(day) AS last_seen_date
FROM source
WHERE day IS NOT NULL AND product_category <> '' AND model_name <> ''
GROUP BY ALL
