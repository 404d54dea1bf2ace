-- The objects of the landed news files that are complete JSON arrays.
SELECT * FROM (
    SELECT file_id, string_split(file_path, '/')[-1] AS file_name,
           unnest(json_extract(CASE WHEN json_valid(file_text) THEN file_text END, '$[*]')) AS item
    FROM landed_files WHERE feed = 'news'
) WHERE json_type(item) = 'OBJECT'
