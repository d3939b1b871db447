SELECT id,
    coalesce(mszoning, (SELECT mszoning FROM dwellings GROUP BY 1 ORDER BY count(mszoning) DESC, 1 LIMIT 1))
        AS mszoning,
    coalesce(electrical, (SELECT electrical FROM dwellings GROUP BY 1 ORDER BY count(electrical) DESC, 1 LIMIT 1))
        AS electrical,
    coalesce(garagecars, (SELECT garagecars FROM dwellings GROUP BY 1 ORDER BY count(garagecars) DESC, 1 LIMIT 1))
        AS garagecars,
    coalesce(lotarea, (SELECT lotarea FROM dwellings GROUP BY 1 ORDER BY count(lotarea) DESC, 1 LIMIT 1))::DOUBLE
        AS lotarea,
    coalesce(alley, 'none') AS alley
FROM dwellings
