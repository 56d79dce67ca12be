-- Alert rows whose count differs between event-time and arrival order.
WITH clean AS (
  SELECT * FROM position_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
    AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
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
),
arrival_alerts AS (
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
),
e AS (SELECT time1, time2, vid, xway, seg, dir, pos, count(*) AS event_count FROM alerts GROUP BY ALL),
a AS (SELECT time1, time2, vid, xway, seg, dir, pos, count(*) AS arrival_count FROM arrival_alerts GROUP BY ALL)
SELECT time1, time2, vid, xway, seg, dir, pos,
       coalesce(event_count, 0) AS event_count, coalesce(arrival_count, 0) AS arrival_count
FROM e FULL OUTER JOIN a USING (time1, time2, vid, xway, seg, dir, pos)
WHERE coalesce(event_count, 0) <> coalesce(arrival_count, 0)
