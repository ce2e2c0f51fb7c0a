-- Each cell of the landed CSV files' readable lines, under its file's lower-cased heading.
WITH lines AS (
    SELECT file_id, feed, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT file_id, feed, regexp_split_to_array(content, '\r?\n') AS texts
          FROM landed_files WHERE feed IN ('stats', 'valuations'))
), split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS texts
    FROM lines WHERE line <> '' OR line_no = 1
), quoted AS (
    SELECT file_id, feed, line_no, len(texts) AS width,
           unnest(texts) AS cell, generate_subscripts(texts, 1) AS cell_no
    FROM split
), cells AS (
    SELECT * REPLACE (CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END AS cell)
    FROM quoted
)
SELECT c.file_id, c.feed, c.line_no, lower(header.cell) AS heading,
       CASE WHEN c.cell NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL') THEN c.cell END AS cell
FROM cells c JOIN (SELECT * FROM cells WHERE line_no = 1) header USING (file_id, cell_no)
WHERE c.line_no > 1 AND c.width <= header.width
