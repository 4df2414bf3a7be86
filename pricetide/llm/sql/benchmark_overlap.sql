WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS number, id, is_item,
        regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id AS id, text, false AS is_item FROM documents
        UNION ALL SELECT item_id, text, true FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT
        number, id, is_item, width,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS spelled
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT
        document.number,
        list_unique(flatten(list(range(document.start, document.start + document.width))))
            AS words_hit,
        list_sort(list_distinct(list(item.id::VARCHAR))) AS items
    FROM windows AS document JOIN windows AS item USING (spelled)
    WHERE item.is_item AND NOT document.is_item
    GROUP BY document.number
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(words_hit, 0)::BIGINT AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (number)
WHERE NOT is_item
