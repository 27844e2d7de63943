SELECT loan_id, count(DISTINCT Customer_ID) AS customers,
       count(DISTINCT loan_start_date) AS start_dates, count(DISTINCT tenure) AS tenures,
       count(DISTINCT loan_amt) FILTER (NOT isnan(loan_amt)) AS amounts
FROM (SELECT typed.* FROM ledger)
WHERE loan_id IS NOT NULL
GROUP BY loan_id
HAVING greatest(customers, start_dates, tenures, amounts) > 1
