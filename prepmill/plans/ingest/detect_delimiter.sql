WITH bare AS (
    SELECT path, regexp_replace(line, '"([^"\\]|\\.)*"|''([^''\\]|\\.)*''', '', 'gs') AS text,
        unnest([',', chr(9), '|', ';', '^', chr(1)]) AS mark, unnest(range(6)) AS preference
    FROM upload_lines
), assessed AS (
    SELECT path, mark, preference, count(*) AS n_lines, list(DISTINCT len(string_split(text, mark))) AS widths
    FROM bare GROUP BY 1, 2, 3
)
SELECT path, n_lines, coalesce(arg_min(mark, preference) FILTER (len(widths) = 1 AND widths[1] > 1), '') AS delimiter
FROM assessed GROUP BY 1, 2
