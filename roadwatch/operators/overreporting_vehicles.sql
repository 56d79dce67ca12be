-- Units sending more than one report for the same second.
WITH per_second AS (SELECT vid, time, count(*) AS n FROM position_reports GROUP BY vid, time)
SELECT vid, CAST(sum(n) AS BIGINT) AS reports, count(*) AS distinct_times, max(n) AS max_same_time
FROM per_second GROUP BY vid HAVING max(n) >= 2
