-- The distinct summaries of the feed that have an id and only finite features.
SELECT DISTINCT snapshot_id AS row_id, *
FROM card_snapshots
WHERE cust_id IS NOT NULL
  AND isfinite(COLUMNS(* EXCLUDE (snapshot_id, program_id, period_end, issued_at, cust_id))::DOUBLE)
