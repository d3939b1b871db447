WITH RECURSIVE boundaries(edge) AS (
    SELECT 8 UNION ALL SELECT greatest(edge + 1, 11 * edge // 10) FROM boundaries WHERE 11 * edge // 10 < 256
), lines AS (
    SELECT line_id, corpus, side, len(regexp_extract_all(line, '[^\t-\r \x85\pZ]+'))::INT + 1 AS size,
        row_number() OVER (PARTITION BY corpus, side ORDER BY line_id) AS k,
        count(*) OVER (PARTITION BY corpus, side) AS n_lines
    FROM parallel_lines WHERE split = 'train'
), pairs AS (
    SELECT s.line_id, s.size AS source, t.size AS target, greatest(s.size, t.size) AS length,
        (SELECT list(edge ORDER BY edge) FROM boundaries) AS edges
    FROM lines s JOIN lines t USING (corpus, k, n_lines) WHERE s.side = 'source' AND t.side = 'target' AND length <= 256
), batches AS (
    SELECT *, (row_number() OVER (PARTITION BY bucket ORDER BY line_id) - 1)
        // (2048 // coalesce(edges[bucket + 1], 257)) AS batch_no
    FROM (SELECT *, len([edge FOR edge IN edges IF edge <= length])::INT AS bucket FROM pairs)
)
SELECT line_id, length, bucket, batch_no, max(source) OVER batch AS padded_source,
    max(target) OVER batch AS padded_target
FROM batches WINDOW batch AS (PARTITION BY bucket, batch_no)
