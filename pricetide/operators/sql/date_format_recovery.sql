WITH shaped AS (
    SELECT
        trim(date, ' ') AS text,
        CASE regexp_replace(text, '[0-9]', '9', 'g')
            WHEN '9999-99-99' THEN 'yyyy-MM-dd'
            WHEN '9999/99/99' THEN 'yyyy/MM/dd'
            WHEN '99999999' THEN 'yyyyMMdd'
            WHEN '99/99/9999' THEN 'MM/dd/yyyy'
        END AS layout,
        CASE layout
            WHEN 'yyyy-MM-dd' THEN try_strptime(text, '%Y-%m-%d')
            WHEN 'yyyy/MM/dd' THEN try_strptime(text, '%Y/%m/%d')
            WHEN 'yyyyMMdd' THEN try_strptime(text, '%Y%m%d')
            WHEN 'MM/dd/yyyy' THEN try_strptime(text, '%m/%d/%Y')
        END::DATE AS day
    FROM price_raw
)
SELECT
    CASE WHEN year(day) >= 1 THEN layout ELSE 'unreadable' END AS date_format,
    CASE WHEN year(day) >= 1 THEN day END AS snapshot_date,
    count(*) AS row_count
FROM shaped
GROUP BY ALL
