-- uses: unmatched_team_names, known_names
WITH lowered AS (
    SELECT name, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM (SELECT name FROM known_names UNION SELECT raw_name FROM unmatched_team_names)
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substr(text, place, 3) AS trigram
          FROM (SELECT *, unnest(range(1, length(text) - 1)) AS place FROM lowered))
), scored AS (
    SELECT u.name AS raw_name, k.name AS suggested_team,
           count(*) / (u.size + k.size - count(*)) AS similarity
    FROM trigrams u JOIN trigrams k USING (trigram)
    WHERE u.name IN (SELECT raw_name FROM unmatched_team_names)
      AND k.name IN (SELECT name FROM known_names)
    GROUP BY u.name, k.name, u.size, k.size
)
SELECT * FROM scored WHERE similarity >= 0.6
QUALIFY row_number() OVER (PARTITION BY raw_name ORDER BY similarity DESC, suggested_team) = 1
