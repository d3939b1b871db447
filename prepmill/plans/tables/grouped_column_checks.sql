WITH cells AS (
    SELECT name, unnest(['unit', 'value', 'global_step', 'status']) AS column_name,
        unnest([unit, value::VARCHAR, global_step::VARCHAR, status]) AS cell,
        unnest([unit != '', isfinite(value), global_step IS NOT NULL, status != '']) AS present
    FROM run_log
), counts AS (
    SELECT name, column_name, cell, present, count(*) AS n FROM cells GROUP BY ALL
)
SELECT name, column_name, sum(n)::BIGINT AS n_rows, sum(if(present, 0, n))::BIGINT AS n_missing, max(n) AS top_count,
    n_missing >= 0.4 * n_rows AS na_flag, top_count >= 0.95 * n_rows AS constant_flag
FROM counts GROUP BY name, column_name
