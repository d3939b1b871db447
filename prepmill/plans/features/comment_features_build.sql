WITH comments AS (
    SELECT DISTINCT * FROM forum_comments
), kept AS (
    SELECT c.comment_id, c.split, c.score, starts_with(c.parent_id, 't3')::INT AS toplevel, [
        [coalesce(c.forum, '')],
        regexp_extract_all(c.author, '[^ ]+'),
        regexp_extract_all(c.body, '[^ \n]+'),
        regexp_extract_all(if(starts_with(c.parent_id, 't1'), p.body, ''), '[^ \n]+')
    ] AS texts
    FROM comments c LEFT JOIN comments p ON p.split = c.split AND p.comment_id = substr(c.parent_id, 4)
    WHERE c.split IN ('train', 'eval') AND c.score_hidden IS NOT TRUE AND left(c.parent_id, 2) IN ('t1', 't3')
), words AS (
    SELECT comment_id, split, field, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT *, unnest(range(4)) AS field, unnest(texts) AS words FROM kept)
), vocabulary AS (
    SELECT field, word, row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, word DESC) - 1 AS id
    FROM words WHERE split = 'train' GROUP BY field, word HAVING count(*) >= 10
), ids AS (
    SELECT comment_id, max(coalesce(id, -1)) FILTER (field = 0) AS forum_id,
        coalesce(list(coalesce(id, -1) ORDER BY place) FILTER (field = 1), []) AS author_ids,
        coalesce(list(coalesce(id, -1) ORDER BY place) FILTER (field = 2), []) AS body_ids,
        coalesce(list(coalesce(id, -1) ORDER BY place) FILTER (field = 3), []) AS parent_body_ids
    FROM words LEFT JOIN vocabulary USING (field, word) GROUP BY comment_id
)
SELECT * EXCLUDE (texts) FROM kept JOIN ids USING (comment_id)
