WITH stripped AS (
    SELECT
        date, current_price_usd,
        trim(COLUMNS('model|platform'), ' '),
        trim(COLUMNS('category|condition'), ' ' || chr(9) || chr(10) || chr(13) || chr(160))
    FROM price_history
), counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY product_category) AS category_uses,
        count(*) OVER (PARTITION BY condition) AS condition_uses
    FROM stripped
), source AS (
    SELECT * REPLACE (
        first(product_category) OVER (
            PARTITION BY lower(product_category) ORDER BY category_uses DESC, product_category
        ) AS product_category,
        first(condition) OVER (
            PARTITION BY lower(condition) ORDER BY condition_uses DESC, condition
        ) AS condition
    )
    FROM counted
), prices AS (
    SELECT
        product_category, model_name, platform, condition,
        date_trunc('month', date) AS month,
        ((sum(current_price_usd) * 1000)::HUGEINT // count(*) * 0.001)::DECIMAL(18, 2) AS price
    FROM source
    WHERE date IS NOT NULL
        AND '' NOT IN (product_category, model_name, platform, condition)
        AND current_price_usd > 0
    GROUP BY ALL
), compared AS (
    SELECT
        *,
        min(price) FILTER (lower(condition) = 'new')
            OVER (PARTITION BY product_category, model_name, platform, month) AS new_price
    FROM prices
    QUALIFY lower(condition) <> 'new' AND new_price IS NOT NULL
)
SELECT
    product_category,
    condition,
    count(*) AS comparison_count,
    count(*) FILTER (price >= new_price) AS not_cheaper_count,
    ((sum(price) * 10000000)::HUGEINT // (sum(new_price) * 100)::HUGEINT * 0.001)::DECIMAL(18, 2)
        AS price_index
FROM compared
GROUP BY ALL
