WITH sides AS (
    SELECT day, refined, 1 AS side FROM corrected UNION ALL SELECT day, refined, -1 FROM ledger
)
SELECT snapshot_date,
       EXISTS (SELECT 1 FROM sides WHERE day = snapshot_date
               GROUP BY refined HAVING sum(side) <> 0) AS silver_differs,
       EXISTS (SELECT 1 FROM sides WHERE day = snapshot_date AND refined.mob = 6
               GROUP BY refined.loan_id, refined.Customer_ID, coalesce(refined.dpd >= 30, false)
               HAVING sum(side) <> 0) AS gold_differs
FROM months
