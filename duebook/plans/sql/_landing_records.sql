-- Delivered CSV lines, split into headers, records and the cells of sound records.
split_lines AS (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY feed, file_name) AS is_header,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN token[1] = '"' THEN replace(token[2:-3], '""', '"') ELSE token[:-2] END
            FOR token IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS fields
    FROM landing_lines
),
header_columns AS (
    SELECT feed, file_name, column_name, min(place) AS place
    FROM (
        SELECT feed, file_name, unnest(fields) AS column_name,
            generate_subscripts(fields, 1) AS place
        FROM split_lines WHERE is_header
    )
    GROUP BY ALL
),
landed_records AS (
    SELECT r.*,
        CASE WHEN r.fields IS NULL OR h.fields IS NULL THEN 'bad_quoting'
             WHEN len(r.fields) <> len(h.fields) THEN 'field_count' END AS shape_fault
    FROM split_lines r JOIN split_lines h USING (feed, file_name)
    WHERE h.is_header AND NOT r.is_header AND r.line_text <> ''
),
landed_cells AS (
    SELECT feed, file_name, line_no, column_name,
        CASE WHEN fields[place] NOT IN ('', 'NA', 'null') THEN fields[place] END AS cell,
        regexp_full_match(cell, '-?[0-9]{1,15}') AS is_whole,
        regexp_full_match(cell, '-?[0-9]{1,15}([.][0-9]+)?') AS is_number,
        CASE WHEN cell IS NOT NULL THEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND cell >= '0001' AND try_cast(cell AS DATE) IS NOT NULL END AS is_day
    FROM landed_records JOIN header_columns USING (feed, file_name)
    WHERE shape_fault IS NULL
)
