-- Complete passes of segments 52-56 with the speed over the distance between first and last report.
WITH clean AS (
  SELECT * FROM position_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
    AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 31 THEN 1 ELSE 0 END AS st
  FROM clean WHERE seg BETWEEN 52 AND 56
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, lane, spd)
),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, lane, spd
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
),
passes AS (
  SELECT vid, xway, dir, min(time) AS start_time, max(time) AS end_time, avg(spd) AS avg_spd,
         abs(last(pos ORDER BY time, pos, seg, lane, spd) - first(pos ORDER BY time, pos, seg, lane, spd)) AS feet
  FROM numbered GROUP BY vid, xway, dir, sid HAVING count(DISTINCT seg) = 5
)
SELECT vid, xway, dir, start_time, end_time, avg_spd,
       CASE WHEN end_time > start_time THEN feet * 15 / (22 * (end_time - start_time)) END AS measured_spd,
       avg_spd >= 60 AS fined,
       CASE WHEN end_time > start_time THEN feet >= 88 * (end_time - start_time) END AS measured_over
FROM passes
