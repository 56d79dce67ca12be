-- Paths delivered more than once.
WITH per_file AS (SELECT file_id, count(*) AS n FROM report_lines GROUP BY file_id)
SELECT path, count(*) AS deliveries, min(modified_at) AS first_modified, max(modified_at) AS last_modified,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS lines
FROM report_files LEFT JOIN per_file USING (file_id) GROUP BY path HAVING count(*) >= 2
