WITH rated AS (
    SELECT line_id, user_id, movie_id, rating, embedding::DOUBLE[] AS own, count(*) OVER (PARTITION BY user_id) AS n
    FROM ratings JOIN movies USING (movie_id) WHERE rating IS NOT NULL AND embedding IS NOT NULL
    QUALIFY n BETWEEN 5 AND 1000
), sums AS (
    SELECT user_id, list(total ORDER BY i) AS total
    FROM (SELECT user_id, i, sum(own[i]) AS total FROM rated, range(1, 17) AS dimensions(i) GROUP BY ALL)
    GROUP BY user_id
), queries AS (
    SELECT *, [total[i] - own[i] FOR i IN range(1, 17)] AS query FROM rated JOIN sums USING (user_id)
)
SELECT count(*) AS n, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT 3.5 + list_dot_product(query, own) / sqrt(n - 1) - rating AS miss FROM queries)
