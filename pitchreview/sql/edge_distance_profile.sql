WITH b AS (SELECT *, abs(px) - 0.83 AS dx, greatest(sz_bot - pz, pz - sz_top) AS dz FROM challenge_log
           WHERE px IS NOT NULL AND pz IS NOT NULL AND sz_top IS NOT NULL AND sz_bot IS NOT NULL),
d AS (SELECT *, CASE WHEN dx > 0 OR dz > 0 THEN sqrt(greatest(dx, 0) ^ 2 + greatest(dz, 0) ^ 2)
                     ELSE greatest(dx, dz) END AS dist FROM b)
SELECT CAST(floor(dist * 12) AS INTEGER) AS band, original_call, count(*) AS n,
       count(*) FILTER (WHERE is_overturned) AS n_overturned,
       CAST(count(*) FILTER (WHERE is_overturned) AS DOUBLE) / count(*) AS rate
FROM d GROUP BY ALL
