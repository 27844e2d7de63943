SELECT loan_id, min(snapshot_date) FILTER (dpd >= 30) AS first_bad_date, max(dpd) AS worst_dpd,
       max(snapshot_date) AS last_date,
       count(*) FILTER (dpd >= 30 AND snapshot_date = latest) > 0 AS still_bad
FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY loan_id) AS latest FROM daily_silver)
WHERE loan_id IS NOT NULL
GROUP BY loan_id HAVING worst_dpd >= 30
