SELECT
    count(*) AS total_rows,
    min(date) AS begin_date,
    max(date) AS end_date,
    count(DISTINCT product_category) AS total_category,
    count(DISTINCT model_name) AS total_models,
    count(DISTINCT platform) AS total_platforms
FROM price_history
