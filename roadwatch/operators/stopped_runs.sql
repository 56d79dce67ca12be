-- Runs of at least four same-position reports in event-time order.
-- Identical reports are counted per distinct report first, so the order
-- that flags a run start and the order that numbers runs have no ties.
WITH clean AS (
  SELECT * FROM position_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
    AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
),
cells AS (
  SELECT vid, xway, dir, time, pos, seg, lane, spd, count(*) AS n FROM clean GROUP BY ALL
),
flagged AS (
  SELECT *, CASE WHEN lag(pos) OVER w IS DISTINCT FROM pos THEN 1 ELSE 0 END AS st
  FROM cells WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, lane, spd)
),
numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, lane, spd
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rid
  FROM flagged
)
SELECT vid, xway, dir, min(pos) AS pos, first(seg ORDER BY time, seg, lane, spd) AS seg,
       min(time) AS start_time, max(time) AS end_time,
       CAST(sum(n) AS BIGINT) AS reports, CAST(sum(n) - 3 AS BIGINT) AS alerts
FROM numbered GROUP BY vid, xway, dir, rid HAVING sum(n) >= 4
