WITH steps AS (
    SELECT run_id, logged_at, global_step, epoch_us(logged_at) AS micros, max(value) AS batch_size
    FROM run_log WHERE name = 'train_step' AND isfinite(value) AND global_step > 5 GROUP BY ALL
)
SELECT run_id, logged_at, global_step,
    1e6 * batch_size * (global_step - lag(global_step) OVER run) / nullif(micros - lag(micros) OVER run, 0)
        AS current_rate,
    1e6 * batch_size * (global_step - first(global_step) OVER run) / nullif(micros - first(micros) OVER run, 0)
        AS average_rate
FROM steps WINDOW run AS (PARTITION BY run_id ORDER BY logged_at, global_step)
QUALIFY row_number() OVER run > 1
