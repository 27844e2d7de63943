SELECT *, count(*) OVER () AS row_count FROM gold
ORDER BY snapshot_date, loan_id NULLS LAST, Customer_ID NULLS LAST, label
LIMIT 20
