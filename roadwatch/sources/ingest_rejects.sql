-- Rejected lines with their reason.
WITH stripped AS (SELECT *, regexp_replace(line, ',+$', '') AS body FROM report_lines),
split_lines AS (SELECT *, string_split(body, ',') AS parts FROM stripped),
checked AS (
  SELECT *, len(parts) AS nf,
         len(parts) = 8 AND list_bool_and(list_transform(parts,
           lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)) AS ok
  FROM split_lines
)
SELECT line_id, file_id, line_no, line, CASE WHEN nf <> 8 THEN 'field_count' ELSE 'number' END AS reason FROM checked WHERE NOT ok
