WITH buckets AS (
    SELECT snapshot_date,
           CASE WHEN dpd = 0 THEN 'current' WHEN dpd < 30 THEN '1-29' WHEN dpd < 60 THEN '30-59'
                WHEN dpd < 90 THEN '60-89' WHEN dpd >= 90 THEN '90+' ELSE 'unknown' END AS bucket,
           count(*) AS loans, sum(balance) AS total_balance, sum(overdue_amt) AS total_overdue
    FROM panel GROUP BY ALL
)
SELECT *,
       total_balance / nullif(greatest(sum(total_balance) OVER (PARTITION BY snapshot_date), 0), 0)
           AS balance_share
FROM buckets
