WITH typed AS (
    SELECT
        delivered_at,
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS date,
        nullif(trim(COLUMNS('^.*(category|model|platform|condition|event|status).*$'), ' '), '')
            AS "\0",
        try_cast(regexp_extract(COLUMNS('_price_'), '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(18, 2)),
        try_cast(regexp_extract(discount_pct, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(10, 2))
            AS discount_pct,
        try_cast(regexp_extract(rating, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(4, 2)) AS rating,
        try_cast(regexp_extract(reviews_count, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS reviews_count
    FROM price_arrivals
)
SELECT *
FROM typed
WHERE date IS NOT NULL
    AND length(COLUMNS('category|platform|condition|status')) <= 100
    AND length(model_name) <= 200
    AND coalesce(length(sale_event), 0) <= 100
