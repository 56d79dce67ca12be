-- Accident alerts over windows of four in event-time order.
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
)
SELECT * FROM alerts
