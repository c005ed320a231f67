-- uses: usable_snapshots
-- named: feature_values
-- One row per usable summary and feature.
UNPIVOT (
    SELECT row_id,
           COLUMNS(* EXCLUDE (row_id, snapshot_id, program_id, period_end, issued_at, cust_id))::DOUBLE
    FROM usable_snapshots
) ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE x
