WITH stripped AS (
    SELECT
        date, discount_pct,
        trim(COLUMNS('platform|sale_event'), ' ' || chr(9) || chr(10) || chr(13) || chr(160))
    FROM price_history
), counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY platform) AS platform_uses,
        count(*) OVER (PARTITION BY sale_event) AS event_uses
    FROM stripped
    WHERE lower(sale_event) NOT IN ('', 'none', 'no event')
), source AS (
    SELECT
        date, discount_pct,
        first(platform) OVER (PARTITION BY lower(platform) ORDER BY platform_uses DESC, platform)
            AS platform,
        first(sale_event) OVER (PARTITION BY lower(sale_event) ORDER BY event_uses DESC, sale_event)
            AS sale_event
    FROM counted
), event_rows AS (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY platform, sale_event ORDER BY date
            RANGE BETWEEN INTERVAL 8 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) = 0 AS is_first_day
    FROM source
    WHERE date IS NOT NULL AND platform <> ''
), runs AS (
    SELECT
        *,
        max(date) FILTER (is_first_day) OVER (PARTITION BY platform, sale_event ORDER BY date)
            AS start_date
    FROM event_rows
)
SELECT
    platform,
    sale_event,
    start_date,
    max(date) AS end_date,
    count(DISTINCT date) AS observed_days,
    count(*) AS row_count,
    ((sum(discount_pct) * 1000)::HUGEINT // count(discount_pct) * 0.001)::DECIMAL(10, 2)
        AS avg_discount_pct
FROM runs
GROUP BY ALL
