WITH arrears AS (
    SELECT snapshot_date, Customer_ID, count(*) AS overdue_loans,
           sum(round(overdue_amt::DOUBLE * 100)::BIGINT)::BIGINT AS overdue_cents
    FROM panel WHERE Customer_ID IS NOT NULL AND overdue_amt > 0 GROUP BY ALL
)
SELECT snapshot_date,
       row_number() OVER (PARTITION BY snapshot_date ORDER BY overdue_cents DESC, Customer_ID)::INT
           AS place,
       Customer_ID, overdue_loans, overdue_cents
FROM arrears QUALIFY place <= 100
