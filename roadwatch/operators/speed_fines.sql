-- Speed radar: every complete report above 90 mph.
WITH clean AS (
  SELECT * FROM position_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
    AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
),
fines AS (SELECT time, vid, xway, seg, dir, spd FROM clean WHERE spd > 90)
SELECT * FROM fines
