-- Mean speed and distinct vehicles per segment and minute, travel lanes and documented ranges only.
SELECT xway, dir, seg, CAST(time // 60 AS INTEGER) AS minute, avg(spd) AS avg_spd, count(DISTINCT vid) AS vehicles
FROM position_reports
WHERE time IS NOT NULL AND vid IS NOT NULL AND lane BETWEEN 1 AND 3 AND spd BETWEEN 0 AND 100
  AND xway IS NOT NULL AND dir BETWEEN 0 AND 1 AND seg BETWEEN 0 AND 99 AND pos BETWEEN 0 AND 527999
GROUP BY ALL
