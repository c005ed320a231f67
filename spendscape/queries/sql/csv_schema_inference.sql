-- uses: export_fields
SELECT file_name, column_name, count(field) AS value_count,
       ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS inferred_type,
       column_name <> 'cust_id' AND value_count > 0 AND inferred_type = 'string' AS blocks_fit
FROM (SELECT DISTINCT file_name, column_name FROM card_csv_lines, export_columns)
LEFT JOIN export_fields USING (file_name, column_name)
GROUP BY file_name, column_name
