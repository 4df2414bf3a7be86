SELECT
    CASE WHEN date NOT LIKE '%0000-%'
        THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
    END AS date,
    trim(product_category, ' ') AS product_category,
    trim(model_name, ' ') AS model_name,
    trim(platform, ' ') AS platform,
    trim(condition, ' ') AS condition,
    nullif(trim(sale_event, ' '), '') AS sale_event,
    trim(stock_status, ' ') AS stock_status,
    try_cast(regexp_extract(COLUMNS('_price_'), '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(18, 2)),
    try_cast(regexp_extract(discount_pct, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(10, 2))
        AS discount_pct,
    try_cast(regexp_extract(rating, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(4, 2)) AS rating,
    try_cast(regexp_extract(reviews_count, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS reviews_count
FROM price_raw
