WITH cells AS (
    SELECT neighborhood, unnest(['saleprice', 'lotarea']) AS measure, unnest([saleprice, lotarea])::DOUBLE AS x
    FROM dwellings WHERE neighborhood IS NOT NULL AND saleprice IS NOT NULL AND lotarea IS NOT NULL
)
SELECT neighborhood, measure, sum(x) AS total, round(100 * sum(x) / count(*)) / 100 AS mean, min(x) AS minimum,
    max(x) AS maximum, median(x) AS median
FROM cells GROUP BY 1, 2
