WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        trim(COLUMNS('category|model|platform|condition|event|status'), ' '),
        try_cast(regexp_extract(discount_pct, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(10, 4))
            AS discount
    FROM price_raw
), aged AS (
    SELECT *, date_diff('month', first_seen_date, day)::INT AS age
    FROM source JOIN dim_product USING (product_category, model_name)
)
SELECT
    day AS snapshot_date,
    product_key, product_category, model_name,
    platform AS platform_name,
    condition AS condition_name,
    if(sale_event <> '', sale_event, 'No Event') AS sale_event_name,
    stock_status AS stock_status_name,
    first_seen_date,
    age AS product_age_month,
    ['01. 0-6 Months', '02. 7-12 Months', '03. 13-24 Months', '04. 25-36 Months', '05. 37+ Months']
        [1 + (age > 6)::INT + (age > 12)::INT + (age > 24)::INT + (age > 36)::INT]
            AS product_age_bucket,
    ((sum(discount) * 10000000)::HUGEINT // count(*) * 0.0000001)::DECIMAL(18, 6)
        AS daily_discount_pct,
    count(*) AS source_row_count
FROM aged
WHERE age >= 0 AND discount IS NOT NULL
GROUP BY ALL
