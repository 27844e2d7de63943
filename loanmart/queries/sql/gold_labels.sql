SELECT * FROM gold WHERE snapshot_date = DATE '2024-12-01'
