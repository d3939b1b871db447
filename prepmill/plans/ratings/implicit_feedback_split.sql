WITH kept AS (
    SELECT * FROM ratings QUALIFY count(*) OVER (PARTITION BY user_id) >= 20
), marked AS (
    SELECT *, min(line_id) OVER (PARTITION BY user_id) AS user_first,
        min(line_id) OVER (PARTITION BY movie_id) AS movie_first,
        row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC, line_id DESC) AS age
    FROM kept
)
SELECT line_id, user_id, movie_id, dense_rank() OVER (ORDER BY user_first) - 1 AS user_index,
    dense_rank() OVER (ORDER BY movie_first) - 1 AS movie_index, if(age = 1, 'eval', 'train') AS split
FROM marked
