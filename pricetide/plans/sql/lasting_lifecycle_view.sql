WITH delivered AS (
    SELECT trim(COLUMNS(*), ' '), unnest(['first_load', 'new_data']) AS phase FROM price_raw
    UNION ALL
    SELECT trim(COLUMNS(* EXCLUDE (delivered_at)), ' '), 'new_data'
    FROM price_arrivals
    WHERE coalesce(length(trim(model_name, ' ')), 0) <= 200
        AND ifnull(length(trim(COLUMNS('category|platform|condition|event|status'), ' ')), 0) <= 100
), source AS (
    SELECT
        * REPLACE (if(sale_event <> '', sale_event, 'No Event') AS sale_event),
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        try_cast(regexp_extract(discount_pct, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(10, 4))
            AS discount
    FROM delivered
), aged AS (
    SELECT *, date_diff('month', min(day) OVER product, day)::INT AS age
    FROM source
    WHERE day IS NOT NULL AND product_category <> '' AND model_name <> ''
    WINDOW product AS (PARTITION BY phase, product_category, model_name)
), offers AS (
    SELECT
        phase, product_category, model_name, age, day,
        platform, condition, sale_event, stock_status,
        ((sum(discount) * 10000000)::HUGEINT // count(*) * 0.0000001)::DECIMAL(18, 6) AS daily,
        count(*) AS observations
    FROM aged
    WHERE discount IS NOT NULL
    GROUP BY ALL
)
SELECT
    phase,
    product_category,
    age AS product_age_month,
    ['01. 0-6 Months', '02. 7-12 Months', '03. 13-24 Months', '04. 25-36 Months', '05. 37+ Months']
        [1 + (age > 6)::INT + (age > 12)::INT + (age > 24)::INT + (age > 36)::INT]
            AS product_age_bucket,
    count(*) AS view_rows,
    count(DISTINCT model_name) AS product_count,
    sum(observations)::BIGINT AS source_rows,
    sum(daily)::DECIMAL(28, 6) AS discount_sum
FROM offers
GROUP BY ALL
