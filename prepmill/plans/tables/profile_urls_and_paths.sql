WITH urls AS (
    SELECT split_part(url, '://', 1) AS scheme, substr(url, instr(url, '://') + 3) AS rest,
        split_part(rest, '#', 1) AS located, split_part(located, '?', 1) AS address, split_part(address, '/', 1) AS host
    FROM pages WHERE contains(url, '://')
), paths AS (
    SELECT uri, string_split(uri, '/')[-1] AS name, string_split(name, '.')[-1] AS ending,
        if(ending != '' AND length(ending) + 1 < length(name), '.' || ending, '') AS suffix
    FROM photos WHERE uri != ''
), parts AS (
    SELECT unnest(['scheme', 'host', 'path', 'query', 'fragment']) AS component,
        unnest([scheme, host, substr(address, length(host) + 1), substr(located, length(address) + 2),
            substr(rest, length(located) + 2)]) AS value
    FROM urls
    UNION ALL
    SELECT unnest(['parent', 'name', 'suffix', 'stem']),
        unnest([left(uri, greatest(length(uri) - length(name) - 1, 0)), name, suffix,
            left(name, length(name) - length(suffix))])
    FROM paths
)
SELECT component, row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, value)::INT AS rank, value,
    count(*) AS n
FROM parts GROUP BY component, value QUALIFY rank <= 10
