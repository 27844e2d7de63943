SELECT loan_id, Customer_ID, coalesce(dpd >= 30, false)::INT AS label, '30dpd_6mob' AS label_def,
       snapshot_date, snapshot_date >= DATE '2025-01-01' AS added
FROM daily_silver
WHERE mob = 6 AND day(snapshot_date) = 1
  AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-03-10'
