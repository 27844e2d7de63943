WITH loans AS (
    FROM panel WHERE mob = 6 AND Customer_ID IS NOT NULL AND loan_start_date IS NOT NULL
)
SELECT l.loan_id, l.snapshot_date, l.Customer_ID, l.bad AS label, count(p.bad) AS prior_labels,
       count(*) FILTER (p.bad = 1) AS prior_bad,
       max(p.snapshot_date) FILTER (p.bad = 1) AS last_bad_date
FROM loans l
LEFT JOIN loans p ON p.Customer_ID = l.Customer_ID AND p.snapshot_date < l.loan_start_date
GROUP BY ALL
