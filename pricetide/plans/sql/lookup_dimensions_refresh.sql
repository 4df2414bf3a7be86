WITH members (table_name, member_key, member_name, created_at) AS (
    SELECT 'dim_platform', * FROM dim_platform
    UNION ALL SELECT 'dim_condition', * FROM dim_condition
    UNION ALL SELECT 'dim_stock_status', * FROM dim_stock_status
), seen (table_name, member_name) AS (
    SELECT 'dim_platform', trim(platform, ' ') FROM price_raw
    UNION SELECT 'dim_condition', trim(condition, ' ') FROM price_raw
    UNION SELECT 'dim_stock_status', trim(stock_status, ' ') FROM price_raw
)
SELECT *, false AS is_new FROM members
UNION ALL
SELECT
    table_name,
    (SELECT coalesce(max(member_key), 0) FROM members WHERE members.table_name = seen.table_name)
        + row_number() OVER (PARTITION BY table_name ORDER BY member_name),
    member_name, TIMESTAMPTZ '2026-02-01 00:00:00+00', true
FROM seen ANTI JOIN members USING (table_name, member_name)
WHERE member_name <> ''
