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
SELECT image_id, t.place::INT AS object_no, d.place::INT AS candidate_no,
    greatest(least(t.ymax, d.ymax) - greatest(t.ymin, d.ymin), 0)
        * greatest(least(t.xmax, d.xmax) - greatest(t.xmin, d.xmin), 0) AS intersection,
    intersection / ((t.ymax - t.ymin) * (t.xmax - t.xmin) + (d.ymax - d.ymin) * (d.xmax - d.xmin) - intersection) AS iou,
    intersection / ((d.ymax - d.ymin) * (d.xmax - d.xmin)) AS ioa,
    pow(t.ymin - d.ymin, 2) + pow(t.xmin - d.xmin, 2) + pow(t.ymax - d.ymax, 2) + pow(t.xmax - d.xmax, 2)
        AS corner_distance
FROM truths t JOIN detections d USING (image_id) WHERE intersection > 0
