WITH zone AS (
    SELECT batch, time FROM position_reports
    WHERE seg BETWEEN 52 AND 56 AND time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL
      AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL AND pos IS NOT NULL
),
batches AS (SELECT DISTINCT batch FROM position_reports),
clocks AS (
    SELECT b.batch, max(z.time) - 600 AS clock
    FROM batches b LEFT JOIN zone z ON z.batch < b.batch GROUP BY b.batch
)
SELECT c.batch, count(z.time) AS zone_reports,
       count(CASE WHEN z.time + 31 <= c.clock THEN 1 END) AS dropped
FROM clocks c LEFT JOIN zone z ON z.batch = c.batch
GROUP BY c.batch
