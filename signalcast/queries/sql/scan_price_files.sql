WITH fields AS (
    SELECT file_id, line_no,
           cells[list_position(header, '<TICKER>')] AS ticker, cells[list_position(header, '<DTYYYYMMDD>')] AS day_text,
           cells[list_position(header, '<TIME>')] AS time_text, cells[list_position(header, '<CLOSE>')] AS close_text
    FROM (SELECT *, string_split(line, ',') AS cells, string_split(first_line, ',') AS header FROM landed_lines)
    WHERE feed = 'prices' AND filled_no > 1 AND len(cells) = len(header)
)
SELECT file_id, line_no, ticker, try_strptime(day_text || ' ' || lpad(time_text, 6, '0'), '%Y%m%d %H%M%S') AS bar_ts,
       try_cast(close_text AS DOUBLE) AS close_price
FROM fields
WHERE ticker <> '' AND regexp_full_match(day_text || ' ' || time_text || ' ' || close_text,
    '[1-9]\d{7} \d{1,6} [-+.\deE]+')
  AND bar_ts IS NOT NULL AND isfinite(close_price)
