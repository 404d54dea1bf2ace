WITH fields AS (
    SELECT file_id, left(path[-1], 6) AS pair,
           [cells[list_position(header, name)] FOR name IN ['Order', 'Command', 'Volume', 'OpenTime',
               'CloseTime']] AS cell
    FROM (SELECT *, string_split(line, ';') AS cells, string_split(first_line, ';') AS header FROM landed_lines)
    WHERE feed = 'orders' AND ends_with(path[-1], ' Orders.csv') AND filled_no > 1 AND len(cells) = len(header)
)
SELECT file_id, pair, try_cast(cell[1] AS BIGINT) AS order_id, nullif(cell[2], '') AS side,
       try_cast(cell[3] AS DECIMAL(18, 5)) AS lots, nullif(cell[4], '') AS open_time, nullif(cell[5], '') AS close_time
FROM fields
WHERE list_count(cell) = 5 AND regexp_full_match(cell[1] || ' ' || cell[3], '[-+]?\d+ [-+]?\d*(\.\d{0,5}0*)?')
  AND order_id IS NOT NULL AND lots IS NOT NULL
