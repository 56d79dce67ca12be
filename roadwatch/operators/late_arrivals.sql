-- Per batch: reports, late reports (lateness > 1 s) and the largest lateness.
WITH ordered AS (
  SELECT batch, time,
         max(time) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM position_reports
), late AS (SELECT batch, greatest(coalesce(newest - time, 0), 0) AS lateness FROM ordered)
SELECT batch, count(*) AS reports, count(*) FILTER (WHERE lateness > 1) AS late_reports,
       CAST(max(lateness) AS INTEGER) AS max_lateness
FROM late GROUP BY batch
