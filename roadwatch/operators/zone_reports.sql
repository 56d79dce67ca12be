-- Reports inside segments 52-56, with arrival.
WITH clean AS (
  SELECT * FROM position_reports
  WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
    AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
)
SELECT arrival, time, vid, spd, xway, lane, dir, seg, pos FROM clean WHERE seg BETWEEN 52 AND 56
