WITH fitted AS (
    SELECT min(lotarea) AS lotarea_low, max(lotarea) AS lotarea_high, avg(lotarea) AS lotarea_mean,
        stddev_samp(lotarea) AS lotarea_std, max(abs(lotarea)) AS lotarea_top,
        min(saleprice) AS saleprice_low, max(saleprice) AS saleprice_high, avg(saleprice) AS saleprice_mean,
        stddev_samp(saleprice) AS saleprice_std, max(abs(saleprice)) AS saleprice_top
    FROM dwellings WHERE id % 5 != 0
)
SELECT id, if(id % 5 = 0, 'test', 'train') AS split,
    round(if(lotarea_high > lotarea_low, (lotarea - lotarea_low) / (lotarea_high - lotarea_low),
        0 * (lotarea - lotarea_low) + 0.5), 3) AS lotarea_minmax,
    round(if(lotarea_std > 0, (lotarea - lotarea_mean) / lotarea_std, 0 * (lotarea - lotarea_low)), 3)
        AS lotarea_standard,
    round(lotarea / if(lotarea_top = 0, 1, lotarea_top), 3) AS lotarea_maxabs,
    round(if(saleprice_high > saleprice_low, (saleprice - saleprice_low) / (saleprice_high - saleprice_low),
        0 * (saleprice - saleprice_low) + 0.5), 3) AS saleprice_minmax,
    round(if(saleprice_std > 0, (saleprice - saleprice_mean) / saleprice_std, 0 * (saleprice - saleprice_low)), 3)
        AS saleprice_standard,
    round(saleprice / if(saleprice_top = 0, 1, saleprice_top), 3) AS saleprice_maxabs
FROM dwellings, fitted
