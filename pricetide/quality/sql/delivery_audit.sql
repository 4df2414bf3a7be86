WITH delivered AS (
    SELECT
        delivered_at,
        CASE WHEN date NOT LIKE '%0000-%'
            THEN try_cast(regexp_extract(date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE)
        END AS day,
        timezone('UTC', delivered_at)::DATE - day AS delay,
        row(*COLUMNS(* EXCLUDE (delivered_at))) AS content
    FROM price_arrivals
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY content ORDER BY delivered_at) AS turn FROM delivered
)
SELECT
    delivered_at,
    count(*) AS row_count,
    count(*) FILTER (turn > 1) AS redelivered_rows,
    count(*) FILTER (delay > 30) AS late_rows,
    count(*) - count(day) AS undated_rows,
    max(delay) AS longest_delay_days
FROM ranked
GROUP BY delivered_at
