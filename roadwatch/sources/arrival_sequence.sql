-- Every line numbered in arrival order across files.
SELECT l.line_id, l.file_id, l.line_no,
       row_number() OVER (ORDER BY f.modified_at, f.path, f.file_id, l.line_no, l.line_id) AS seq
FROM report_lines l JOIN report_files f USING (file_id)
