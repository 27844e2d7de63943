SELECT loan_id, last(Customer_ID ORDER BY snapshot_date) AS Customer_ID,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*)::INT AS months_seen, last(mob ORDER BY snapshot_date) AS mob,
       last(balance ORDER BY snapshot_date) AS balance, last(dpd ORDER BY snapshot_date) AS dpd,
       sum(paid_amt) AS total_paid, max(dpd) AS worst_dpd, sum(bad)::INT AS bad_months,
       min(snapshot_date) FILTER (bad = 1) AS first_bad_date
FROM panel GROUP BY loan_id
