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
SELECT DISTINCT image_id, d.place::INT AS candidate_no, d.label, score::DOUBLE AS score
FROM truths t JOIN detections d USING (image_id)
WHERE NOT is_crowd AND score > 0.5 AND d.ymax - d.ymin > 8 AND d.xmax - d.xmin > 8
    AND d.ymin >= 0 AND d.xmin >= 0 AND d.ymax <= height AND d.xmax <= width
    AND 2 * greatest(least(t.ymax, d.ymax) - greatest(t.ymin, d.ymin), 0)
        * greatest(least(t.xmax, d.xmax) - greatest(t.xmin, d.xmin), 0) >= (d.ymax - d.ymin) * (d.xmax - d.xmin)
