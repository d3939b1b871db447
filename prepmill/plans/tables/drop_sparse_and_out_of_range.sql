SELECT id, saleprice, (81 - list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))::INT AS n_missing
FROM dwellings
WHERE n_missing / 81 < 0.2 AND (saleprice IS NULL OR saleprice BETWEEN 50000 AND 1000000)
