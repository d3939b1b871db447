SELECT line_id, if(row_number() OVER (ORDER BY line_id) <= 9 * count(*) OVER () // 10, 'train', 'eval') AS split
FROM ratings
