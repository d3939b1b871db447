WITH overall AS (
    SELECT quantile_cont(saleprice::DOUBLE, [0.25, 0.75]) AS q FROM dwellings
), boxes AS (
    SELECT neighborhood, count(*) AS n, quantile_cont(saleprice::DOUBLE, [0.25, 0.5, 0.75]) AS q
    FROM dwellings
    WHERE neighborhood IS NOT NULL AND saleprice BETWEEN (SELECT q[1] - 1.5 * (q[2] - q[1]) FROM overall)
        AND (SELECT q[2] + 1.5 * (q[2] - q[1]) FROM overall)
    GROUP BY neighborhood
)
SELECT neighborhood, n, round(q[1] - 1.5 * (q[3] - q[1]), 2) AS lower_whisker, round(q[1], 2) AS q1,
    round(q[2], 2) AS median, round(q[3], 2) AS q3, round(q[3] + 1.5 * (q[3] - q[1]), 2) AS upper_whisker
FROM boxes
