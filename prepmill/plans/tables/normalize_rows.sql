WITH vectors AS (
    SELECT id, [bsmtfinsf1, bsmtfinsf2, bsmtunfsf]::DOUBLE[] AS raw, if(list_count(raw) = 3, raw, NULL) AS v,
        [abs(x) FOR x IN v] AS sizes, sqrt(list_sum([x * x FOR x IN v])) AS euclidean
    FROM dwellings
)
SELECT id,
    [if(x = 0, 0, round(1000 * x / list_sum(sizes)) / 1000) FOR x IN v] AS l1,
    [if(x = 0, 0, round(1000 * x / euclidean) / 1000) FOR x IN v] AS l2,
    [if(x = 0, 0, round(1000 * x / list_max(sizes)) / 1000) FOR x IN v] AS max_norm,
    [sign(x)::DOUBLE FOR x IN v] AS per_column
FROM vectors
