SELECT image_id, coalesce(class_id, -1)::BIGINT AS class_id, coalesce(uri, '') AS uri,
    coalesce(pixels, ''::BLOB) AS pixels,
    [o.label::BIGINT FOR o IN objects IF o.label IS NOT NULL AND o.ymin IS NOT NULL] AS labels,
    [o.ymin FOR o IN objects IF o.label IS NOT NULL AND o.ymin IS NOT NULL] AS ymins
FROM photos
