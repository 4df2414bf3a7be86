WITH unseen AS (
    SELECT if(trim(sale_event, ' ') <> '', trim(sale_event, ' '), 'No Event') AS name FROM price_raw
    EXCEPT
    SELECT sale_event_name FROM dim_sale_event
)
SELECT *, false AS is_new FROM dim_sale_event
UNION ALL
SELECT
    (SELECT coalesce(max(sale_event_key), 0) FROM dim_sale_event)
        + row_number() OVER (ORDER BY name),
    name, TIMESTAMPTZ '2026-02-01 00:00:00+00', true
FROM unseen
