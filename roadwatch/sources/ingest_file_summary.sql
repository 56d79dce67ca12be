-- Per delivered file: lines, accepted reports and rejects by reason.
WITH stripped AS (SELECT *, regexp_replace(line, ',+$', '') AS body FROM report_lines),
split_lines AS (SELECT *, string_split(body, ',') AS parts FROM stripped),
checked AS (
  SELECT *, len(parts) AS nf,
         len(parts) = 8 AND list_bool_and(list_transform(parts,
           lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)) AS ok
  FROM split_lines
),
per_file AS (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE ok) AS accepted,
         count(*) FILTER (WHERE NOT ok AND nf <> 8) AS field_count_rejects,
         count(*) FILTER (WHERE NOT ok AND nf = 8) AS number_rejects
  FROM checked GROUP BY file_id
)
SELECT f.file_id, f.path, f.modified_at, coalesce(lines, 0) AS lines, coalesce(accepted, 0) AS accepted,
       coalesce(field_count_rejects, 0) AS field_count_rejects, coalesce(number_rejects, 0) AS number_rejects
FROM report_files f LEFT JOIN per_file p USING (file_id)
