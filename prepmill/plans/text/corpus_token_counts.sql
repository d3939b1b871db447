WITH tokens AS (
    SELECT unnest(regexp_extract_all(
        regexp_replace(line, '^[\t-\r \x85\pZ]+|[\t-\r \x85\pZ]+$', '', 'g'), '[\pL\pN]+|[^\pL\pN]+')) AS token
    FROM parallel_lines WHERE split = 'train' AND side IN ('source', 'target')
)
SELECT token, count(*) AS n FROM tokens WHERE token != ' ' GROUP BY token
