WITH source AS (
    SELECT
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day
    FROM price_raw
), days AS (
    SELECT
        unnest(generate_series(min(day), make_date(year(max(day)), 12, 31), INTERVAL 1 DAY)) AS day
    FROM source
)
SELECT
    day::DATE AS date_key,
    year(day)::INT AS year,
    quarter(day)::INT AS quarter_number,
    'Q' || quarter(day) AS quarter_name,
    month(day)::INT AS month_number,
    monthname(day) AS month_name,
    strftime(day, '%Y-%m') AS year_month,
    strftime(day, '%Y%m')::INT AS year_month_number,
    dayofmonth(day)::INT AS day_number,
    dayname(day) AS day_name,
    isodow(day)::INT AS day_of_week_number,
    week(day)::INT AS week_number,
    isodow(day) > 5 AS is_weekend
FROM days
