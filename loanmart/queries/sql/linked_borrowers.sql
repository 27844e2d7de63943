WITH RECURSIVE holdings AS (
    SELECT DISTINCT loan_id, customer_id AS customer
    FROM loan_ledger WHERE loan_id <> '' AND customer_id <> ''
), reach(customer, other) AS (
    SELECT customer, customer FROM holdings
    UNION
    SELECT r.customer, b.customer
    FROM reach r JOIN holdings a ON a.customer = r.other JOIN holdings b USING (loan_id)
)
SELECT r.customer AS Customer_ID, min(other) AS group_id, count(DISTINCT other) AS group_customers,
       count(DISTINCT loan_id) AS group_loans
FROM reach r JOIN holdings h ON h.customer = r.other
GROUP BY r.customer
