-- Reports arriving with an earlier time than the key's previous report.
SELECT arrival, vid, xway, dir, time, prev_time FROM (
  SELECT *, lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY arrival) AS prev_time FROM position_reports
) WHERE time < prev_time
