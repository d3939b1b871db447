WITH listed AS (
    SELECT image_id, height, width, generate_subscripts(objects, 1) - 1 AS place, unnest(objects, recursive := true)
    FROM photos
), complete AS (
    SELECT * REPLACE (ymin::DOUBLE AS ymin, xmin::DOUBLE AS xmin, ymax::DOUBLE AS ymax, xmax::DOUBLE AS xmax)
    FROM listed WHERE COLUMNS(*) IS NOT NULL
), moved AS (
    SELECT image_id, place::INT AS object_no, label,
        (least(greatest(c.ymin, 0.125), 0.875) - 0.125) * height AS ymin,
        (0.875 - least(greatest(c.xmax, 0.125), 0.875)) * width AS xmin,
        (least(greatest(c.ymax, 0.125), 0.875) - 0.125) * height AS ymax,
        (0.875 - least(greatest(c.xmin, 0.125), 0.875)) * width AS xmax
    FROM complete c WHERE NOT is_crowd
)
SELECT * FROM moved WHERE ymax - ymin > 4 AND xmax - xmin > 4
