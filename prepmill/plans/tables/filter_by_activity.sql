SELECT * FROM ratings QUALIFY count(*) OVER (PARTITION BY user_id) BETWEEN 5 AND 1000
