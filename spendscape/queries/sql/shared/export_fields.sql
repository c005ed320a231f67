-- uses: export_columns
-- One row per data line and column: its text (null if empty), its narrowest type and its value.
SELECT *,
       CASE WHEN field IS NULL THEN NULL
            WHEN regexp_full_match(field, '[+-]?[0-9]+')
                 AND try_cast(field AS INT) IS NOT NULL THEN 1
            WHEN regexp_full_match(field, '[+-]?[0-9]+')
                 AND try_cast(field AS BIGINT) IS NOT NULL THEN 2
            WHEN field = 'NaN' THEN 3
            WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(field AS DOUBLE)) THEN 3
            ELSE 4 END AS width,
       if(width <= if(data_type = 'int', 1, 3), try_cast(field AS DOUBLE), NULL) AS x
FROM (
    SELECT (file_name, line_no)::VARCHAR AS row_id, file_name, line_no, line_text,
           len(fields) AS field_count, export_columns.*,
           nullif(trim(fields[position], '"'), '') AS field
    FROM (
        SELECT *, regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1) AS fields
        FROM card_csv_lines
        WHERE line_no > 1 AND trim(line_text, ' ') <> ''
    ), export_columns
)
