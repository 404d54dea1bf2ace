-- The non-empty lines of all landed files: line_no counts all lines, filled_no only these.
SELECT *, row_number() OVER in_file AS filled_no, first_value(line) OVER in_file AS first_line
FROM (
    SELECT file_id, feed, landed_at, string_split(file_path, '/') AS path,
           unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM landed_files)
)
WHERE line <> ''
WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
