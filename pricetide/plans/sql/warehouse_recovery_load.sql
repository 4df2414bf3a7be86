WITH shaped AS (
    SELECT
        trim(COLUMNS(* EXCLUDE (date)), ' '),
        trim(date, ' ') AS text,
        regexp_replace(text, '[0-9]', '9', 'g') AS shape,
        CASE shape
            WHEN '9999-99-99' THEN try_strptime(text, '%Y-%m-%d')
            WHEN '9999/99/99' THEN try_strptime(text, '%Y/%m/%d')
            WHEN '99999999' THEN try_strptime(text, '%Y%m%d')
            WHEN '99/99/9999' THEN try_strptime(text, '%m/%d/%Y')
        END::DATE AS day
    FROM price_raw
), sightings AS (
    SELECT
        *,
        date_diff('month', min(day) OVER (PARTITION BY product_category, model_name), day) AS age,
        platform <> '' AND condition <> '' AND stock_status <> '' AS is_fact,
        shape = '9999-99-99' AND (sale_event <> '' OR 'None' IN (SELECT sale_event FROM shaped))
            AS was_accepted
    FROM shaped
    WHERE year(day) >= 1 AND product_category <> '' AND model_name <> ''
)
SELECT
    product_category,
    model_name,
    min(day) AS first_seen_date,
    max(day) AS last_seen_date,
    count(*) FILTER (is_fact AND was_accepted) AS rows_before,
    count(*) FILTER (is_fact) AS rows_after,
    count(*) FILTER (is_fact AND coalesce(sale_event, '') IN ('', 'No Event')) AS no_event_rows,
    coalesce(sum(age) FILTER (is_fact), 0)::BIGINT AS age_month_sum
FROM sightings
GROUP BY product_category, model_name
