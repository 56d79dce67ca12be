WITH clean AS (
    SELECT * FROM position_reports
    WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
      AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
),
distinct_reports AS (
    SELECT time, vid, spd, xway, lane, dir, seg, pos, count(*) AS copies
    FROM clean GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN pos = lag(pos) OVER w THEN 0 ELSE 1 END AS starts
    FROM distinct_reports
    WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, lane, spd)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, lane, spd) AS run
    FROM marked
),
stops AS (
    SELECT vid, xway, dir, any_value(pos) AS pos,
           first(seg ORDER BY time, pos, seg, lane, spd) AS seg,
           min(time) AS start_time, max(time) AS end_time
    FROM numbered GROUP BY vid, xway, dir, run HAVING sum(copies) >= 4
)
SELECT s.vid, s.xway, s.dir, s.pos, s.seg, s.start_time, s.end_time,
       count(DISTINCT CASE WHEN r.time BETWEEN s.start_time AND s.end_time THEN r.vid END) AS vehicles,
       avg(CASE WHEN r.time BETWEEN s.start_time AND s.end_time THEN r.spd END) AS spd_during,
       avg(CASE WHEN r.time NOT BETWEEN s.start_time AND s.end_time THEN r.spd END) AS spd_otherwise
FROM stops s
LEFT JOIN clean r ON r.xway = s.xway AND r.dir = s.dir AND r.seg = s.seg AND r.vid <> s.vid
GROUP BY s.vid, s.xway, s.dir, s.pos, s.seg, s.start_time, s.end_time
