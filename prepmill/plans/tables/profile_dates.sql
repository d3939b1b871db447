WITH counts AS (
    SELECT 'logged_at' AS column_name, logged_at AS value, count(*) AS n FROM run_log GROUP BY logged_at
    UNION ALL SELECT 'received_at', received_at, count(*) FROM predict_requests GROUP BY received_at
    UNION ALL SELECT 'o_orderdate', o_orderdate, count(*) FROM orders GROUP BY o_orderdate
)
SELECT column_name, sum(if(value IS NULL, n, 0))::BIGINT AS n_missing, count(value) AS n_distinct,
    min(value) AS earliest, max(value) AS latest, (epoch_us(latest) - epoch_us(earliest)) / 1e6 AS range_seconds,
    coalesce(list(value ORDER BY n DESC, value) FILTER (value IS NOT NULL), [])[:10] AS top_values,
    coalesce(list(n ORDER BY n DESC, value) FILTER (value IS NOT NULL), [])[:10] AS top_counts
FROM counts GROUP BY column_name
