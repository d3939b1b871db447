SELECT *, n_duplicates / greatest(n_rows, 1) AS p_duplicates,
    n_cells_missing / greatest(n_rows * len(column_names), 1) AS p_cells_missing
FROM (
    SELECT 'dwellings' AS dataset,
        (SELECT list(column_name) FROM (DESCRIBE dwellings)) AS column_names,
        count(*) AS n_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dwellings)) AS n_duplicates,
        (SELECT coalesce(sum(list_sum([*COLUMNS(*)])), 0) FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM dwellings))::BIGINT
            AS n_cells_missing
    FROM dwellings
    UNION ALL
    SELECT 'forum_comments' AS dataset,
        (SELECT list(column_name) FROM (DESCRIBE forum_comments)) AS column_names,
        count(*) AS n_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM forum_comments)) AS n_duplicates,
        (SELECT coalesce(sum(list_sum([*COLUMNS(*)])), 0) FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM forum_comments))::BIGINT
            AS n_cells_missing
    FROM forum_comments
    UNION ALL
    SELECT 'run_log' AS dataset,
        (SELECT list(column_name) FROM (DESCRIBE run_log)) AS column_names,
        count(*) AS n_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM run_log)) AS n_duplicates,
        (SELECT coalesce(sum(list_sum([*COLUMNS(*)])), 0) FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM run_log))::BIGINT
            AS n_cells_missing
    FROM run_log
)
