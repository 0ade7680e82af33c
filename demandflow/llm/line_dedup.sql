-- Lines left in each document once those found in ten or more documents are gone.
WITH lines AS (
  SELECT doc_id, position, line,
         translate(trim(line, E' \t\n\x0B\x0C\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), E'\n')) AS line,
               generate_subscripts(string_split(coalesce(text, ''), E'\n'), 1) AS position
        FROM documents)),
common AS (SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(c.key) AS n_dropped,
       sha256(coalesce(string_agg(line, E'\n' ORDER BY position) FILTER (WHERE c.key IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common c USING (key)
GROUP BY doc_id
