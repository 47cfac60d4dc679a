SELECT feed, file_name, column_name, place AS "position", count(cell) AS filled_values,
    CASE WHEN bool_and(is_whole) THEN 'bigint'
         WHEN bool_and(is_number) THEN 'double'
         WHEN bool_and(is_day) THEN 'date'
         ELSE 'string' END AS inferred_type
FROM header_columns LEFT JOIN landed_cells USING (feed, file_name, column_name)
GROUP BY ALL
