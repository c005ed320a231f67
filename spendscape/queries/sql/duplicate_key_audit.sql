-- uses: holder_cells
SELECT translate(trim(holder, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS id_key,
       count(*) AS row_count,
       count(DISTINCT holder) AS spellings,
       count(DISTINCT features) AS versions,
       count(*) FILTER (NOT has_gap) AS complete_rows
FROM (
    SELECT holder, list(x ORDER BY position) AS features, bool_or(is_gap) AS has_gap
    FROM holder_cells
    WHERE holder IS NOT NULL
    GROUP BY row_id, holder
)
GROUP BY id_key
HAVING count(*) > 1
