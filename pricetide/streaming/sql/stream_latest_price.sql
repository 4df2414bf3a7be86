WITH typed AS (
    SELECT
        trim(COLUMNS('category|model|platform|condition'), ' '),
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS last_date,
        delivered_at,
        try_cast(regexp_extract(current_price_usd, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(18, 2))
            AS current_price_usd
    FROM price_arrivals
)
SELECT *, count(*) OVER listing AS observation_count
FROM typed
WHERE COLUMNS('category|model|platform|condition') <> ''
    AND last_date IS NOT NULL
    AND current_price_usd > 0
WINDOW listing AS (PARTITION BY product_category, model_name, platform, condition)
QUALIFY
    row_number() OVER (listing ORDER BY last_date DESC, delivered_at DESC, current_price_usd) = 1
