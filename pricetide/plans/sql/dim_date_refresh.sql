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
SELECT * FROM dim_date
UNION ALL
SELECT
    day::DATE, year(day)::INT, quarter(day)::INT, 'Q' || quarter(day),
    month(day)::INT, monthname(day), strftime(day, '%Y-%m'), strftime(day, '%Y%m')::INT,
    dayofmonth(day)::INT, dayname(day), isodow(day)::INT, week(day)::INT, isodow(day) > 5,
    TIMESTAMPTZ '2026-02-01 00:00:00+00'
FROM days ANTI JOIN dim_date ON date_key = day
