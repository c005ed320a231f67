-- uses: export_fields
SELECT file_name, line_no, line_text,
       CASE WHEN field_count <> 18 THEN 'field_count'
            WHEN unreadable IS NOT NULL THEN 'bad_number'
            WHEN missing IS NOT NULL THEN 'missing_value' END AS reason,
       if(field_count = 18, coalesce(unreadable, missing), NULL) AS column_name
FROM (
    SELECT file_name, line_no, line_text, field_count,
           arg_min(column_name, position)
               FILTER (position > 1 AND field IS NOT NULL AND x IS NULL) AS unreadable,
           arg_min(column_name, position)
               FILTER (field IS NULL OR (position > 1 AND isnan(x))) AS missing
    FROM export_fields
    GROUP BY ALL
)
WHERE reason IS NOT NULL
