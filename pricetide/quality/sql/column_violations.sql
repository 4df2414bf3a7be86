WITH fact_nulls AS (
    SELECT count(*) - count(COLUMNS('^(date|product|platform|condition|sale|stock).*_key$'))
    FROM fact_price_snapshot
), arrival_nulls AS (
    SELECT count(*) - count(COLUMNS('date|category|model|platform|condition|status'))
    FROM price_arrivals
), product_lengths AS (
    SELECT
        count(*) FILTER (length(trim(product_category, ' ')) > 100) AS product_category,
        count(*) FILTER (length(trim(model_name, ' ')) > 200) AS model_name
    FROM dim_product
), arrival_lengths AS (
    SELECT
        count(*) FILTER (length(trim(product_category, ' ')) > 100) AS product_category,
        count(*) FILTER (length(trim(model_name, ' ')) > 200) AS model_name,
        count(*) FILTER (length(trim(platform, ' ')) > 100) AS platform,
        count(*) FILTER (length(trim(condition, ' ')) > 100) AS condition,
        count(*) FILTER (length(trim(sale_event, ' ')) > 100) AS sale_event,
        count(*) FILTER (length(trim(stock_status, ' ')) > 100) AS stock_status
    FROM price_arrivals
)
SELECT
    'fact_price_snapshot' AS table_name, name AS column_name, 'not_null' AS rule, value AS row_count
FROM (UNPIVOT fact_nulls ON COLUMNS(*))
UNION ALL
SELECT 'price_arrivals', name, 'not_null', value FROM (UNPIVOT arrival_nulls ON COLUMNS(*))
UNION ALL
SELECT 'dim_product', name, 'max_length', value FROM (UNPIVOT product_lengths ON COLUMNS(*))
UNION ALL
SELECT 'price_arrivals', name, 'max_length', value FROM (UNPIVOT arrival_lengths ON COLUMNS(*))
