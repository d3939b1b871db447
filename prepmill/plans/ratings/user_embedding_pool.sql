WITH sums AS (
    SELECT user_id, i, count(*) AS n, sum(rating * embedding[i]) AS total, sum(rating) AS weight,
        sqrt(sum(rating * rating)) AS norm
    FROM ratings JOIN movies USING (movie_id), range(1, 17) AS dimensions(i)
    WHERE rating IS NOT NULL AND embedding IS NOT NULL GROUP BY user_id, i
)
SELECT user_id, n, list(total ORDER BY i) AS pooled_sum, list(total / weight ORDER BY i) AS pooled_mean,
    list(total / norm ORDER BY i) AS pooled_sqrtn
FROM sums GROUP BY user_id, n
