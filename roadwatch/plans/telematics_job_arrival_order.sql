-- As the raw-line job, with accident windows in line arrival order.
WITH stripped AS (SELECT *, regexp_replace(line, ',+$', '') AS body FROM report_lines),
split_lines AS (SELECT *, string_split(body, ',') AS parts FROM stripped),
checked AS (
  SELECT *, len(parts) AS nf,
         len(parts) = 8 AND list_bool_and(list_transform(parts,
           lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)) AS ok
  FROM split_lines
),
typed AS (
  SELECT line_id, file_id, line_no,
         CAST(parts[1] AS INTEGER) AS time, CAST(parts[2] AS INTEGER) AS vid, CAST(parts[3] AS INTEGER) AS spd,
         CAST(parts[4] AS INTEGER) AS xway, CAST(parts[5] AS INTEGER) AS lane, CAST(parts[6] AS INTEGER) AS dir,
         CAST(parts[7] AS INTEGER) AS seg, CAST(parts[8] AS INTEGER) AS pos
  FROM checked WHERE ok
),
ordered AS (
  SELECT t.*, row_number() OVER (ORDER BY f.modified_at, f.path, f.file_id, t.line_no, t.line_id) AS arrival
  FROM typed t JOIN report_files f USING (file_id)
),
clean AS (SELECT * FROM ordered),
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
  SELECT t3 AS time1,
         CASE WHEN NOT (time = t3 AND spd = s3 AND lane = l3 AND seg = g3) THEN time
              WHEN NOT (t1 = t3 AND s1 = s3 AND l1 = l3 AND g1 = g3) THEN t1
              WHEN NOT (t2 = t3 AND s2 = s3 AND l2 = l3 AND g2 = g3) THEN t2
              ELSE t3 END AS time2,
         vid, xway, g3 AS seg, dir, p3 AS pos
  FROM (
    SELECT *,
      lag(time, 1) OVER w AS t1, lag(spd, 1) OVER w AS s1, lag(lane, 1) OVER w AS l1, lag(seg, 1) OVER w AS g1, lag(pos, 1) OVER w AS p1,
      lag(time, 2) OVER w AS t2, lag(spd, 2) OVER w AS s2, lag(lane, 2) OVER w AS l2, lag(seg, 2) OVER w AS g2, lag(pos, 2) OVER w AS p2,
      lag(time, 3) OVER w AS t3, lag(spd, 3) OVER w AS s3, lag(lane, 3) OVER w AS l3, lag(seg, 3) OVER w AS g3, lag(pos, 3) OVER w AS p3
    FROM clean WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY arrival)
  ) WHERE p3 IS NOT NULL AND p3 = pos AND p2 = pos AND p1 = pos
)
SELECT 'speedfines.csv' AS file, concat_ws(',', time, vid, xway, seg, dir, spd) AS line FROM clean WHERE spd > 90
UNION ALL
SELECT 'avgspeedfines.csv', concat_ws(',', time1, time2, vid, xway, dir, CAST(avg_spd AS VARCHAR)) FROM avg_fines
UNION ALL
SELECT 'accidents.csv', concat_ws(',', time1, time2, vid, xway, seg, dir, pos) FROM alerts
