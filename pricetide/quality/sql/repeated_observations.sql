SELECT
    date, product_category, model_name, platform, condition,
    count(*) AS row_count,
    count(DISTINCT price_history) AS version_count,
    min(current_price_usd) AS min_price_usd,
    max(current_price_usd) AS max_price_usd
FROM price_history
WHERE date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
