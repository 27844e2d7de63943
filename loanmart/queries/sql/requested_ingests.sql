WITH requests AS (
    SELECT request_id, CASE WHEN regexp_full_match(snapshotdate, '\d{4}-\d\d?-\d\d?')
                            THEN TRY_CAST(snapshotdate AS DATE) END AS snapshot_date
    FROM ingest_requests
)
SELECT request_id, if(snapshot_date IS NULL, 'rejected', 'landed') AS status, snapshot_date,
       if(snapshot_date IS NULL, NULL, count(day)) AS row_count
FROM requests LEFT JOIN ledger ON day = snapshot_date
GROUP BY request_id, snapshot_date
