WITH fitted AS (
    SELECT list(DISTINCT neighborhood ORDER BY neighborhood) AS known
    FROM dwellings WHERE id % 5 != 0 AND neighborhood IS NOT NULL
)
SELECT id, if(id % 5 = 0, 'test', 'train') AS split,
    coalesce(list_position(known, neighborhood) - 1, len(known))::INT AS category_index,
    [(category IS NOT DISTINCT FROM neighborhood)::INT FOR category IN known] AS one_hot,
    known[category_index + 1] AS decoded
FROM dwellings, fitted
