WITH fitted AS (
    SELECT min(list_min(embedding))::DOUBLE AS low, max(list_max(embedding))::DOUBLE AS high
    FROM embeddings WHERE vec_id % 5 != 0
)
SELECT vec_id, if(vec_id % 5 = 0, 'test', 'train') AS split, [(x - low) / (high - low) FOR x IN embedding] AS scaled
FROM embeddings, fitted
