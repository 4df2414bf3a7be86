WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        trim(COLUMNS('category|model|platform|condition|event|status'), ' '),
        try_cast(regexp_extract(COLUMNS('_price_'), '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(18, 2)),
        try_cast(regexp_extract(discount_pct, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(10, 2))
            AS discount_pct,
        try_cast(regexp_extract(rating, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(4, 2)) AS rating,
        try_cast(regexp_extract(reviews_count, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS reviews_count
    FROM price_raw
), fact AS (
    SELECT
        *,
        (current_price_usd * 1000)::HUGEINT AS price,
        (discount_pct * 1000)::HUGEINT AS discount,
        coalesce(sale_event, '') NOT IN ('', 'None', 'No Event') AS in_event,
        date_diff('month', min(day) OVER (PARTITION BY product_category, model_name), day) AS age
    FROM source
    WHERE day IS NOT NULL AND product_category <> '' AND model_name <> ''
    QUALIFY platform <> '' AND condition <> '' AND stock_status <> ''
        AND (sale_event <> '' OR 'None' IN (SELECT sale_event FROM source))
), thousandths AS (
    SELECT
        count(*) * 1000 AS snapshot_count,
        count(DISTINCT [product_category, model_name]) * 1000 AS product_count,
        sum(price) // count(price) AS avg_price_usd,
        sum(discount) // count(discount) AS avg_discount_pct,
        (sum(rating) * 1000)::HUGEINT // count(rating) AS avg_rating,
        sum((stock_status = 'Out of Stock')::INT) * 100000 // count(*) AS out_of_stock_pct,
        sum(discount) FILTER (age <= 6) // count(discount) FILTER (age <= 6) AS early_discount_pct,
        sum(discount) FILTER (age > 24) // count(discount) FILTER (age > 24) AS late_discount_pct,
        sum(price) FILTER (age <= 12) // count(price) FILTER (age <= 12) AS early_price_usd,
        sum(price) FILTER (age > 36) // count(price) FILTER (age > 36) AS late_price_usd,
        sum(discount) FILTER (in_event) // count(discount) FILTER (in_event) AS event_discount_pct,
        sum(discount) FILTER (NOT in_event) // count(discount) FILTER (NOT in_event)
            AS non_event_discount_pct,
        (
            sum(discount) FILTER (in_event) * count(discount) FILTER (NOT in_event)
            - sum(discount) FILTER (NOT in_event) * count(discount) FILTER (in_event)
        ) // (count(discount) FILTER (in_event) * count(discount) FILTER (NOT in_event))
            AS event_lift_pp,
        sum(in_event::INT) * 100000 // count(*) AS event_coverage_pct
    FROM fact
)
SELECT
    CASE
        WHEN metric LIKE '%event%' THEN 'events'
        WHEN metric LIKE 'early%' OR metric LIKE 'late%' THEN 'lifecycle'
        ELSE 'overview'
    END AS section,
    metric,
    (figure * 0.001)::DECIMAL(18, 2) AS metric_value
FROM thousandths UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
