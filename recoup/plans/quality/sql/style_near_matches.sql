-- All orphans against all import styles. The distance function counts bytes, so every character
-- is first given a one-byte stand-in, which holds for up to 127 distinct characters.
WITH imported AS (
    SELECT DISTINCT replace(stylecode, ' ', '') AS style FROM import_lines WHERE style <> ''
),
orphans AS (
    SELECT stylecode AS style FROM ${serial_origin} WHERE style <> '' EXCEPT FROM imported
),
styles AS (FROM imported UNION FROM orphans),
characters AS (
    SELECT letter, chr(CAST(row_number() OVER (ORDER BY letter) AS INTEGER)) AS stand_in
    FROM (SELECT DISTINCT unnest(string_split(upper(style), '')) AS letter FROM styles)
),
spelt AS (
    SELECT
        style,
        translate(
            upper(style),
            (SELECT string_agg(letter, '' ORDER BY letter) FROM characters),
            (SELECT string_agg(stand_in, '' ORDER BY letter) FROM characters)
        ) AS bytes
    FROM styles
)
SELECT
    orphan.style AS stylecode, candidate.style AS import_stylecode,
    CAST(levenshtein(orphan.bytes, candidate.bytes) AS INTEGER) AS distance
FROM (FROM spelt SEMI JOIN orphans USING (style)) AS orphan
JOIN (FROM spelt SEMI JOIN imported USING (style)) AS candidate
    ON length(candidate.bytes) BETWEEN length(orphan.bytes) - 1 AND length(orphan.bytes) + 1
WHERE distance <= 1
