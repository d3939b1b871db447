WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dwellings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), counts AS (
    SELECT column_name, column_type != 'VARCHAR' AS is_numeric, value, count(*) AS n,
        (if(is_numeric, try_cast(value AS BIGINT), 0), value) AS ordering
    FROM cells JOIN (DESCRIBE dwellings) USING (column_name) GROUP BY 1, 2, 3
), summary AS (
    SELECT column_name, is_numeric, sum(n) AS n_rows, count(value) AS n_distinct, bool_or(value IS NULL) AS has_null,
        sum(if(coalesce(value, '') = '', n, 0))::BIGINT AS n_missing,
        list(n ORDER BY n DESC) AS top,
        list(n ORDER BY n DESC) FILTER (value IS NOT NULL) AS top_present,
        list(n ORDER BY ordering) FILTER (value IS NOT NULL) AS by_value
    FROM counts GROUP BY 1, 2
)
SELECT column_name, n_missing, is_numeric AND has_null AS needs_imputing, n_missing >= 0.4 * n_rows AS na_flag,
    list_sum(top[:2]) >= 0.98 * n_rows AS constant_flag,
    coalesce(greatest(by_value[1], by_value[-1]) >= 0.9 * n_rows, false) AS saturation_flag,
    if(is_numeric, coalesce(top_present[1] / top_present[2], 0), NULL) AS freq_ratio,
    if(is_numeric, n_distinct / n_rows, NULL) AS unique_ratio,
    is_numeric AND (n_distinct < 2 OR freq_ratio >= 19 OR unique_ratio >= 0.9) AS near_zero_flag
FROM summary
