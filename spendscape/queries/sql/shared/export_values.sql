-- uses: export_fields
-- named: feature_values
-- One row per complete data line of the export and feature.
SELECT row_id, column_name AS feature, x
FROM export_fields
QUALIFY position > 1 AND bool_and(
    if(position = 1, field IS NOT NULL, coalesce(isfinite(x), false))) OVER (PARTITION BY row_id)
