WITH daily AS (
    SELECT raw.loan_id, day AS snapshot_date,
           make_timestamp(epoch_us(posted_at))::DATE AS posted_day,
           CASE WHEN change_kind <> 'delete' AND refined.mob = 6
                THEN coalesce(refined.dpd >= 30, false)::INT END AS label
    FROM valid_changes WHERE day IN (FROM months)
    QUALIFY row_number() OVER (
        PARTITION BY raw.loan_id, day, posted_day ORDER BY posted_at DESC, change_id DESC) = 1
), known AS (
    FROM daily
    UNION ALL
    SELECT loan_id, snapshot_date, DATE '0001-01-01', max(label) FROM gold GROUP BY 1, 2
)
SELECT d.loan_id, d.snapshot_date, d.posted_day, k.label AS old_label, d.label AS new_label,
       CASE WHEN old_label IS NULL THEN 'added'
            WHEN new_label IS NULL THEN 'removed' ELSE 'flipped' END AS restatement
FROM daily d
ASOF LEFT JOIN known k
  ON d.loan_id = k.loan_id AND d.snapshot_date = k.snapshot_date AND d.posted_day > k.posted_day
WHERE old_label IS DISTINCT FROM new_label
