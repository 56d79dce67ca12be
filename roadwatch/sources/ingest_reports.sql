-- Accepted lines as typed reports.
WITH stripped AS (SELECT *, regexp_replace(line, ',+$', '') AS body FROM report_lines),
split_lines AS (SELECT *, string_split(body, ',') AS parts FROM stripped),
checked AS (
  SELECT *, len(parts) AS nf,
         len(parts) = 8 AND list_bool_and(list_transform(parts,
           lambda x: regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)) AS ok
  FROM split_lines
),
typed AS (
  SELECT line_id, file_id, line_no,
         CAST(parts[1] AS INTEGER) AS time, CAST(parts[2] AS INTEGER) AS vid, CAST(parts[3] AS INTEGER) AS spd,
         CAST(parts[4] AS INTEGER) AS xway, CAST(parts[5] AS INTEGER) AS lane, CAST(parts[6] AS INTEGER) AS dir,
         CAST(parts[7] AS INTEGER) AS seg, CAST(parts[8] AS INTEGER) AS pos
  FROM checked WHERE ok
)
SELECT line_id, time, vid, spd, xway, lane, dir, seg, pos FROM typed
