SELECT cust_id, if(cust_id IN (SELECT cust_id FROM card_holders), 'updated', 'inserted') AS outcome,
       * EXCLUDE (cust_id, program_id, issued_at)
FROM card_snapshots
WHERE cust_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cust_id ORDER BY period_end DESC, issued_at DESC, snapshot_id DESC) = 1
UNION ALL BY NAME
(
    SELECT DISTINCT ON (cust_id) 'kept' AS outcome, *
    FROM card_holders ANTI JOIN card_snapshots USING (cust_id)
    WHERE cust_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
