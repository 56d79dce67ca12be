-- Per trip and segment, the first report with another vehicle's known stop in
-- the same segment or up to four segments onward.
WITH clean AS (
  SELECT * FROM position_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
    AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, lane, spd) AS rn FROM clean
),
flagged AS (
  SELECT *, CASE WHEN lag(pos) OVER (PARTITION BY vid, xway, dir ORDER BY rn) IS DISTINCT FROM pos THEN 1 ELSE 0 END AS st
  FROM ordered
),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY rn) AS rid FROM flagged
),
stops AS (
  SELECT vid, xway, dir, arg_min(seg, rn) AS seg, list(time ORDER BY rn)[4] AS known_time, max(time) AS end_time
  FROM numbered WHERE dir IN (0, 1) GROUP BY vid, xway, dir, rid HAVING count(*) >= 4
),
times AS (SELECT DISTINCT vid, xway, dir, time FROM clean),
gaps AS (
  SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time) <= 31 THEN 0 ELSE 1 END AS st
  FROM times
),
sessions AS (SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time) AS sid FROM gaps),
trips AS (SELECT vid, xway, dir, time, min(time) OVER (PARTITION BY vid, xway, dir, sid) AS start_time FROM sessions),
seen AS (
  SELECT r.vid, r.xway, r.dir, t.start_time, r.seg, r.time,
         min(CASE WHEN r.dir = 0 THEN s.seg - r.seg ELSE r.seg - s.seg END) AS segments_ahead,
         count(DISTINCT s.vid) AS stopped_vehicles
  FROM (SELECT DISTINCT vid, xway, dir, seg, time FROM clean) r
  JOIN trips t USING (vid, xway, dir, time)
  JOIN stops s ON s.xway = r.xway AND s.dir = r.dir AND s.vid <> r.vid AND r.time BETWEEN s.known_time AND s.end_time
    AND (CASE WHEN r.dir = 0 THEN s.seg - r.seg ELSE r.seg - s.seg END) BETWEEN 0 AND 4
  GROUP BY ALL
)
SELECT vid, xway, dir, start_time, seg, time, segments_ahead, stopped_vehicles FROM seen
QUALIFY row_number() OVER (PARTITION BY vid, xway, dir, start_time, seg ORDER BY time) = 1
