-- Reports of an id with another report of it, on another road, at most 30 s away.
WITH conflicting AS (
  SELECT * FROM position_reports r
  WHERE EXISTS (
    SELECT 1 FROM (SELECT DISTINCT vid, xway, dir, time FROM position_reports) o
    WHERE o.vid = r.vid AND (o.xway <> r.xway OR o.dir <> r.dir) AND abs(o.time - r.time) <= 30
  )
)
SELECT vid, count(*) AS reports, count(DISTINCT (xway, dir)) AS roads,
       min(time) AS first_time, max(time) AS last_time
FROM conflicting GROUP BY vid
