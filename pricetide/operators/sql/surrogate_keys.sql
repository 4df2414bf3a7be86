WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        trim(COLUMNS('product_category|model_name'), ' ')
    FROM price_raw
), unseen AS (
    SELECT product_category, model_name
    FROM source
    WHERE day IS NOT NULL AND product_category <> '' AND model_name <> ''
    EXCEPT
    SELECT product_category, model_name FROM dim_product
)
SELECT product_key, product_category, model_name, false AS is_new FROM dim_product
UNION ALL
SELECT
    (SELECT coalesce(max(product_key), 0) FROM dim_product)
        + row_number() OVER (ORDER BY product_category, model_name),
    product_category, model_name, true
FROM unseen
