WITH counts AS (
    SELECT yearbuilt, kitchenqual, count(*) AS n
    FROM dwellings WHERE yearbuilt IS NOT NULL AND kitchenqual IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT yearbuilt, unnest((SELECT list(DISTINCT kitchenqual) FROM counts)) AS kitchenqual
    FROM (SELECT DISTINCT yearbuilt FROM counts)
)
SELECT yearbuilt, kitchenqual, coalesce(n, 0) AS n FROM grid LEFT JOIN counts USING (yearbuilt, kitchenqual)
