-- uses: holder_cells
SELECT count(*) AS rows_read, count(*) FILTER (NOT has_gap) AS rows_kept
FROM (SELECT bool_or(is_gap) AS has_gap FROM holder_cells GROUP BY row_id)
