WITH listed AS (
    SELECT image_id, height, width, generate_subscripts(objects, 1) - 1 AS place, unnest(objects, recursive := true)
    FROM photos
), complete AS (
    SELECT * REPLACE (ymin::DOUBLE AS ymin, xmin::DOUBLE AS xmin, ymax::DOUBLE AS ymax, xmax::DOUBLE AS xmax)
    FROM listed WHERE COLUMNS(*) IS NOT NULL
)
SELECT image_id, count(place)::INT AS n_boxes, coalesce(min(ymin), 0) AS ymin, coalesce(min(xmin), 0) AS xmin,
    coalesce(max(ymax), 1) AS ymax, coalesce(max(xmax), 1) AS xmax
FROM photos LEFT JOIN complete USING (image_id) GROUP BY image_id
