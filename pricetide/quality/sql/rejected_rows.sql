WITH tested AS (
    SELECT
        source.*,
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        CASE
            WHEN day IS NULL THEN 'date'
            WHEN product_key IS NULL THEN 'product'
            WHEN platform_key IS NULL THEN 'platform'
            WHEN condition_key IS NULL THEN 'condition'
            WHEN sale_event_key IS NULL THEN 'sale_event'
            WHEN stock_status_key IS NULL THEN 'stock_status'
        END AS reject_reason
    FROM price_raw AS source
    LEFT JOIN dim_product AS product
        ON product.product_category = trim(source.product_category, ' ')
        AND product.model_name = trim(source.model_name, ' ')
    LEFT JOIN dim_platform ON platform_name = trim(platform, ' ')
    LEFT JOIN dim_condition ON condition_name = trim(condition, ' ')
    LEFT JOIN dim_sale_event
        ON sale_event_name = if(trim(sale_event, ' ') <> '', trim(sale_event, ' '), 'None')
    LEFT JOIN dim_stock_status ON stock_status_name = trim(stock_status, ' ')
)
SELECT * EXCLUDE (day) FROM tested WHERE reject_reason IS NOT NULL
