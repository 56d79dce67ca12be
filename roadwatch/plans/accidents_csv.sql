-- Lines of accidents.csv.
WITH clean AS (
  SELECT * FROM position_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
    AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
),
z AS (SELECT * FROM clean WHERE seg BETWEEN 52 AND 56),
times AS (SELECT DISTINCT vid, xway, dir, time FROM z),
flagged AS (
  SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time - lag(time) OVER w > 31 THEN 1 ELSE 0 END AS st
  FROM times WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time)
),
numbered AS (
  SELECT vid, xway, dir, time,
         sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
),
grouped AS (
  SELECT r.vid, r.xway, r.dir, n.sid, CAST(count(DISTINCT r.seg) AS INTEGER) AS segments, avg(r.spd) AS avg_spd,
         min(r.time) FILTER (WHERE r.seg = 52) AS f52, max(r.time) FILTER (WHERE r.seg = 52) AS l52,
         min(r.time) FILTER (WHERE r.seg = 56) AS f56, max(r.time) FILTER (WHERE r.seg = 56) AS l56
  FROM z r JOIN numbered n USING (vid, xway, dir, time)
  GROUP BY r.vid, r.xway, r.dir, n.sid
),
avg_fines AS (
  SELECT least(CASE WHEN dir = 1 THEN l52 ELSE f52 END, CASE WHEN dir = 0 THEN l56 ELSE f56 END) AS time1,
         greatest(CASE WHEN dir = 1 THEN l52 ELSE f52 END, CASE WHEN dir = 0 THEN l56 ELSE f56 END) AS time2,
         vid, xway, dir, avg_spd
  FROM grouped WHERE segments = 5 AND avg_spd >= 60
),
alerts AS (
  SELECT first_time AS time1, time AS time2, vid, xway, first_seg AS seg, dir, pos
  FROM (
    SELECT *, count(*) OVER w AS n, min(pos) OVER w AS lo, max(pos) OVER w AS hi,
           first_value(time) OVER w AS first_time, first_value(seg) OVER w AS first_seg
    FROM clean
    WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, lane, spd
                 ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
  ) WHERE n = 4 AND lo = hi
)
SELECT line FROM (
SELECT 'speedfines.csv' AS file, concat_ws(',', time, vid, xway, seg, dir, spd) AS line FROM clean WHERE spd > 90
UNION ALL
SELECT 'avgspeedfines.csv', concat_ws(',', time1, time2, vid, xway, dir, CAST(avg_spd AS VARCHAR)) FROM avg_fines
UNION ALL
SELECT 'accidents.csv', concat_ws(',', time1, time2, vid, xway, seg, dir, pos) FROM alerts
) WHERE file = 'accidents.csv'
