WITH fields AS (
    SELECT line_id, split, string_split(if(split = 'predict', '0' || chr(9), '') || line, chr(9)) AS f FROM ad_lines
), valid AS (
    SELECT * FROM fields
    WHERE len(f) = 40 AND f[1] IN ('0', '1')
        AND list_bool_and([regexp_full_match(x, '(-?[0-9]{1,18})?') FOR x IN f[2:14]])
), cells AS (
    SELECT line_id, split, unnest(range(26)) AS field, unnest(f[15:40]) AS value FROM valid
), vocabulary AS (
    SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value DESC) - 1 AS id
    FROM cells WHERE split = 'train' GROUP BY field, value HAVING count(*) >= 15
), ids AS (
    SELECT line_id, list(coalesce(id, -1) ORDER BY field) AS category_ids
    FROM cells LEFT JOIN vocabulary USING (field, value) GROUP BY line_id
), encoded AS (
    SELECT line_id, split, try_cast(f[1] AS INT) AS clicked,
        [coalesce(try_cast(x AS BIGINT), -1) FOR x IN f[2:14]] AS ints, category_ids
    FROM valid JOIN ids USING (line_id)
)
SELECT * FROM encoded WHERE split IN ('train', 'eval')
