-- uses: document_words
WITH windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS first,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
    FROM document_words
), repeats AS (
    SELECT doc_id, count(DISTINCT first + step) AS words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
         range(5) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(d.words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           coalesce(repeats.words, 0) AS n_repeat_words
    FROM document_words d LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM measured
