WITH labels AS (
    UNPIVOT (
        SELECT trim(COLUMNS('category|model|platform|condition|event|status'), ' ') FROM price_raw
    ) ON COLUMNS(*) INTO NAME column_name VALUE spelling
), spellings AS (
    SELECT column_name, spelling, count(*) AS uses FROM labels WHERE spelling <> '' GROUP BY ALL
)
SELECT
    column_name,
    lower(spelling) AS folded_label,
    count(*) AS spelling_count,
    sum(uses)::BIGINT AS row_count,
    first(spelling ORDER BY uses DESC, spelling) AS main_spelling,
    (sum(uses) - max(uses))::BIGINT AS other_rows
FROM spellings
GROUP BY ALL
HAVING count(*) > 1
