SELECT run_id,
    first(status ORDER BY logged_at DESC, status = 'success' DESC, status = 'failure' DESC)
        FILTER (status IS NOT NULL) AS status,
    max(logged_at) FILTER (status IS NOT NULL) AS status_at,
    max(global_step) AS last_step,
    min(global_step) FILTER (name = 'accuracy' AND value >= 0.8 AND NOT isnan(value)) AS reached_step
FROM run_log GROUP BY run_id
