WITH RECURSIVE texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS number, doc_id,
        regexp_extract_all(
            translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), placed AS (
    SELECT number, len(words) AS total, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT number, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= total
), sets AS (
    SELECT number, doc_id, count(shingle) AS size
    FROM texts LEFT JOIN shingles USING (number)
    GROUP BY ALL
), postings AS (
    SELECT number, size, shingle FROM sets JOIN shingles USING (number)
), links AS (
    SELECT a.number AS one, b.number AS other
    FROM postings AS a JOIN postings AS b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach(number, reached) AS (
    SELECT number, number FROM sets
    UNION SELECT number, other FROM reach JOIN links ON reached = one
)
SELECT
    any_value(own.doc_id) AS doc_id,
    any_value(own.size) AS n_shingles,
    min(target.doc_id) AS component_id,
    count(*) AS component_size
FROM sets AS own JOIN reach USING (number) JOIN sets AS target ON target.number = reached
GROUP BY own.number
