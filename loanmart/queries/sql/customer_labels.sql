SELECT Customer_ID, count(DISTINCT loan_id) AS loans,
       count(DISTINCT loan_id) FILTER (label = 1) AS bad_loans, max(label) AS label,
       min(snapshot_date) AS first_label_date,
       min(snapshot_date) FILTER (label = 1) AS first_bad_date
FROM gold WHERE loan_id IS NOT NULL AND Customer_ID IS NOT NULL
GROUP BY Customer_ID
