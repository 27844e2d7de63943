SELECT loan_id, Customer_ID, coalesce(s.dpd >= d.dpd, false)::INT AS label,
       d.dpd || 'dpd_' || d.mob || 'mob' AS label_def, snapshot_date
FROM silver s
JOIN (SELECT DISTINCT dpd, mob FROM label_definitions WHERE dpd IS NOT NULL) d ON s.mob = d.mob
