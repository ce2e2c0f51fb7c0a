-- uses: document_words
WITH tokens AS (
    -- No word is a space, so that stands for the end of a text. `folds` says which are held out.
    SELECT doc_id, held_out, unnest(list_append(lowered, ' ')) AS token
    FROM document_words JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (kinds + 1))))
           AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
