WITH texts AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dwellings) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
), cells AS (
    SELECT column_name, try_cast(cell AS DOUBLE) AS value
    FROM texts JOIN (DESCRIBE dwellings) USING (column_name) WHERE column_type = 'INTEGER'
    UNION ALL SELECT 'value', value FROM run_log
), finite AS (
    SELECT *, if(isfinite(value), value, NULL) AS x FROM cells
), summary AS (
    SELECT column_name, count(x) AS n, count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
        count(*) FILTER (isinf(value)) AS n_infinite, count(DISTINCT x) AS n_distinct,
        count(*) FILTER (x = 0) AS n_zeros, min(x) AS minimum, max(x) AS maximum, sum(x) AS total, avg(x) AS mean,
        var_samp(x) AS variance, stddev_samp(x) AS std, stddev_samp(x) / nullif(avg(x), 0) AS cv,
        quantile_cont(x, [0.05, 0.25, 0.5, 0.75, 0.95]) AS quantiles, quantiles[4] - quantiles[2] AS iqr, mad(x) AS mad,
        if(n_distinct > 1, skewness(x), NULL) AS skewness
    FROM finite GROUP BY column_name
), shape AS (
    SELECT column_name, kurtosis(x - mean) AS kurtosis,
        map_values(histogram(least(floor(10 * (x - minimum) / (maximum - minimum)), 9))) AS bins
    FROM finite JOIN summary USING (column_name) WHERE n_distinct > 1 AND x IS NOT NULL GROUP BY column_name
)
SELECT summary.*, kurtosis,
    list_sum([pow(coalesce(bins[i], 0) - n / 10, 2) / (n / 10) FOR i IN range(1, 11) IF n_distinct > 1]) AS chi_square
FROM summary LEFT JOIN shape USING (column_name)
