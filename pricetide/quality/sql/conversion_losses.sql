WITH typed AS (
    SELECT
        nullif(trim(platform, ' '), '') AS platform,
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS date,
        try_cast(regexp_extract(COLUMNS('_price_'), '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(18, 2)),
        try_cast(regexp_extract(discount_pct, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(10, 2))
            AS discount_pct,
        try_cast(regexp_extract(rating, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(4, 2)) AS rating,
        try_cast(regexp_extract(reviews_count, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS reviews_count
    FROM price_raw
), texts AS (
    SELECT nullif(trim(COLUMNS('platform|date|_price_|discount|rating|reviews'), ' '), '') AS "\0"
    FROM price_raw
), converted AS (
    UNPIVOT (SELECT platform, count(COLUMNS(* EXCLUDE (platform))) FROM typed GROUP BY platform)
    ON COLUMNS(* EXCLUDE (platform)) INTO NAME column_name VALUE valid_rows
), given AS (
    UNPIVOT (
        SELECT platform, count(*) AS all_rows, count(COLUMNS(* EXCLUDE (platform)))
        FROM texts
        GROUP BY platform
    ) ON COLUMNS(* EXCLUDE (platform, all_rows)) INTO NAME column_name VALUE given_rows
)
SELECT
    given.platform,
    given.column_name,
    all_rows - given_rows AS missing_rows,
    valid_rows,
    given_rows - valid_rows AS unreadable_rows
FROM given JOIN converted
    ON given.platform IS NOT DISTINCT FROM converted.platform
    AND given.column_name = converted.column_name
