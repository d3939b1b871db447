WITH shifted AS (
    SELECT grlivarea::BIGINT - min(grlivarea) OVER () AS x, saleprice::BIGINT - min(saleprice) OVER () AS y
    FROM dwellings WHERE grlivarea IS NOT NULL AND saleprice IS NOT NULL
), binned AS (
    SELECT least(30 * x // greatest(max(x) OVER (), 1), 29)::INT AS x_bin,
        least(30 * y // greatest(max(y) OVER (), 1), 29)::INT AS y_bin
    FROM shifted
)
SELECT x_bin, y_bin, count(*) AS n FROM binned GROUP BY ALL
