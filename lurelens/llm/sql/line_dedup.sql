WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents
), lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, number) AS place
    FROM (SELECT doc_id, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS number FROM split)
), firsts AS MATERIALIZED (
    SELECT line, length(line) AS size, string_split(line, '') AS letters, min(place) AS place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY line
), compared AS (
    -- With one edit, the first or the last third of a line is untouched.
    SELECT a.line, a.size, b.line AS other, b.size AS other_size,
           list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(a.letters, b.letters)], true) AS edit
    FROM firsts a JOIN firsts b ON b.size BETWEEN a.size - 1 AND a.size + 1
    WHERE b.place < a.place
      AND (starts_with(b.line, left(a.line, a.size // 3)) OR ends_with(b.line, right(a.line, a.size // 3)))
), edited AS (
    SELECT line FROM compared
    WHERE substr(line, edit + CAST(size >= other_size AS INTEGER))
        = substr(other, edit + CAST(other_size >= size AS INTEGER))
), judged AS (
    SELECT doc_id, number, line, coalesce(lines.place > firsts.place OR line IN (FROM edited), false) AS removed
    FROM lines LEFT JOIN firsts USING (line)
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS text,
           list(number ORDER BY number) FILTER (removed) AS removed_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(removed_lines, []) AS removed_lines, coalesce(len(removed_lines), 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
