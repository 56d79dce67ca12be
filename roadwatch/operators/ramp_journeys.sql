-- Entry-ramp reports directly followed, among a vehicle's ramp reports, by an exit-ramp report.
WITH clean AS (
  SELECT * FROM position_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
    AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
),
ramps AS (
  SELECT vid, xway, dir, seg, time, lane,
         lead(lane) OVER w AS next_lane, lead(seg) OVER w AS exit_seg, lead(time) OVER w AS exit_time
  FROM clean WHERE lane IN (0, 4)
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, lane, spd)
)
SELECT xway, dir, seg AS entry_seg, exit_seg, count(*) AS journeys,
       count(DISTINCT vid) AS vehicles, avg(exit_time - time) AS avg_duration
FROM ramps WHERE lane = 0 AND next_lane = 4 GROUP BY ALL
