WITH left_values AS (
    SELECT DISTINCT name, column_type, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM orders) ON COLUMNS(*)) JOIN (DESCRIBE orders) ON name = column_name
), right_values AS (
    SELECT DISTINCT name, column_type, value
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM lineitem) ON COLUMNS(*))
    JOIN (DESCRIBE lineitem) ON name = column_name
), pairs AS (
    SELECT c.column_name AS left_column, r.name AS right_column, count(*) AS n_right, count(l.value) AS n_shared,
        100 * n_shared / n_right AS similarity
    FROM right_values r JOIN (DESCRIBE orders) c USING (column_type)
    LEFT JOIN left_values l ON l.name = c.column_name AND l.value = r.value
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY similarity DESC, left_column, right_column)::INT AS rank, *
FROM pairs QUALIFY rank <= 10
