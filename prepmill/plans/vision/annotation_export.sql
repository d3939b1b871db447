WITH listed AS (
    SELECT image_id, height, width, generate_subscripts(objects, 1) - 1 AS place, unnest(objects, recursive := true)
    FROM photos
), complete AS (
    SELECT * REPLACE (ymin::DOUBLE AS ymin, xmin::DOUBLE AS xmin, ymax::DOUBLE AS ymax, xmax::DOUBLE AS xmax)
    FROM listed WHERE COLUMNS(*) IS NOT NULL
), truths AS (
    SELECT * REPLACE (ymin * height AS ymin, xmin * width AS xmin, ymax * height AS ymax, xmax * width AS xmax)
    FROM complete
), detections AS (
    SELECT * REPLACE (ymin::DOUBLE AS ymin, xmin::DOUBLE AS xmin, ymax::DOUBLE AS ymax, xmax::DOUBLE AS xmax)
    FROM (
        SELECT image_id, generate_subscripts(candidates, 1) - 1 AS place, unnest(candidates, recursive := true)
        FROM photos
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY image_id, place) AS annotation_id, image_id,
    label AS category_id, xmin AS x, ymin AS y, xmax - xmin AS w, ymax - ymin AS h, area::DOUBLE AS area, is_crowd,
    score::DOUBLE AS score
FROM (SELECT 'truth' AS kind, * FROM truths UNION ALL BY NAME SELECT 'detection' AS kind, * FROM detections)
