-- uses: usable_snapshots
-- The last-issued usable summary of each holder and period.
SELECT *
FROM usable_snapshots
QUALIFY row_number() OVER (
    PARTITION BY cust_id, period_end ORDER BY issued_at DESC, snapshot_id DESC) = 1
