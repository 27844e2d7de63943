SELECT * FROM gold WHERE year(snapshot_date) = 2024
UNION ALL
SELECT loan_id, Customer_ID, coalesce(dpd >= 90, false)::INT, '90dpd_12mob', snapshot_date
FROM silver WHERE year(snapshot_date) = 2023 AND mob = 12
