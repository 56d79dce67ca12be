-- Reports delivered more than once with all eight fields equal.
SELECT time, vid, spd, xway, lane, dir, seg, pos, count(*) AS copies
FROM position_reports GROUP BY time, vid, spd, xway, lane, dir, seg, pos HAVING count(*) >= 2
