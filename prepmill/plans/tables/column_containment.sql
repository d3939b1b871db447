SELECT 'movie_id' AS left_column, 'movie_id' AS right_column, count(*) AS n_right, count(m.movie_id) AS n_shared,
    100 * n_shared / n_right AS similarity
FROM (SELECT DISTINCT movie_id FROM ratings) r LEFT JOIN movies m ON r.movie_id = m.movie_id
