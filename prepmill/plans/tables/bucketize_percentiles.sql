WITH sorted AS (
    SELECT list(rated_at ORDER BY rated_at) AS v, count(*) - 1 AS gaps
    FROM ratings WHERE line_id % 5 != 0 AND rated_at IS NOT NULL
), fitted AS (
    -- In hundredths, which keeps the interpolation exact.
    SELECT list_distinct([
        (100 - p * gaps % 100) * v[p * gaps // 100 + 1] + p * gaps % 100 * v[(p * gaps + 99) // 100 + 1]
        FOR p IN range(100)
    ]) AS edges
    FROM sorted
)
SELECT line_id, if(line_id % 5 = 0, 'test', 'train') AS split,
    if(rated_at IS NULL, NULL, len([edge FOR edge IN edges IF edge <= 100 * rated_at]))::INT AS bucket
FROM ratings, fitted
