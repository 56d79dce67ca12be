-- Complete zone passes with mean speed >= 60.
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
  SELECT r.vid, r.xway, r.dir, n.sid,
         min(r.time) AS start_time, max(r.time) AS end_time, count(*) AS reports,
         CAST(count(DISTINCT r.seg) AS INTEGER) AS segments, avg(r.spd) AS avg_spd,
         list_sort(list(DISTINCT r.seg)) AS segments_seen,
         min(r.time) FILTER (WHERE r.seg = 52) AS f52, max(r.time) FILTER (WHERE r.seg = 52) AS l52,
         min(r.time) FILTER (WHERE r.seg = 56) AS f56, max(r.time) FILTER (WHERE r.seg = 56) AS l56
  FROM z r JOIN numbered n USING (vid, xway, dir, time)
  GROUP BY r.vid, r.xway, r.dir, n.sid
),
passes AS (
  SELECT *,
         CASE WHEN f52 IS NOT NULL AND f56 IS NOT NULL THEN
           least(CASE WHEN dir = 1 THEN l52 ELSE f52 END, CASE WHEN dir = 0 THEN l56 ELSE f56 END) END AS time1,
         CASE WHEN f52 IS NOT NULL AND f56 IS NOT NULL THEN
           greatest(CASE WHEN dir = 1 THEN l52 ELSE f52 END, CASE WHEN dir = 0 THEN l56 ELSE f56 END) END AS time2
  FROM grouped
)
,avg_fines AS (SELECT time1, time2, vid, xway, dir, avg_spd FROM passes WHERE segments = 5 AND avg_spd >= 60)
SELECT * FROM avg_fines
