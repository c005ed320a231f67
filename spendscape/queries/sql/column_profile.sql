-- uses: holder_cells
SELECT column_name, position::INT AS column_no, data_type,
       count(*) FILTER (x IS NULL) AS null_count,
       count(*) FILTER (isnan(x)) AS nan_count,
       count(*) FILTER (isinf(x)) AS infinite_count,
       count(*) FILTER (is_gap AND gaps = 1) AS sole_gap_count,
       count(*) AS total_rows,
       count(*) FILTER (gaps = 0) AS complete_rows
FROM (SELECT *, sum(is_gap::INT) OVER (PARTITION BY row_id) AS gaps FROM holder_cells)
GROUP BY ALL
