WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dwellings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), counts AS (
    SELECT column_name, value, count(*) AS n
    FROM cells JOIN (DESCRIBE dwellings) USING (column_name) WHERE column_type = 'VARCHAR' GROUP BY ALL
)
SELECT column_name, sum(if(value IS NULL, n, 0))::BIGINT AS n_missing, count(value) AS n_distinct,
    coalesce(list(value ORDER BY n DESC, value) FILTER (value IS NOT NULL), [])[:10] AS top_values,
    coalesce(list(n ORDER BY n DESC, value) FILTER (value IS NOT NULL), [])[:10] AS top_counts,
    min(length(value))::INT AS min_length,
    sum(n * length(value)) / sum(n) FILTER (value IS NOT NULL) AS mean_length,
    max(length(value))::INT AS max_length,
    bool_or(regexp_matches(value, '[A-Za-z]')) IS TRUE AS has_letters,
    bool_or(regexp_matches(value, '[0-9]')) IS TRUE AS has_digits,
    bool_or(regexp_matches(value, '[\t-\r ]')) IS TRUE AS has_spaces,
    bool_or(regexp_matches(value, '[^A-Za-z0-9\t-\r ]')) IS TRUE AS has_other
FROM counts GROUP BY column_name
