WITH totals AS (
    SELECT b.snapshot_date, sum(b.due_amt) AS total_due, sum(b.paid_amt) AS total_paid,
           sum(if(a.overdue_amt > 0, a.overdue_amt, 0)) AS opening_arrears
    FROM panel b
    LEFT JOIN panel a
      ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, total_paid / nullif(greatest(total_due, 0), 0) AS billed_rate,
       total_paid / nullif(greatest(total_due + opening_arrears, 0), 0) AS owed_rate,
       sum(total_paid) OVER so_far / nullif(greatest(sum(total_due) OVER so_far, 0), 0)
           AS year_to_date_rate
FROM totals WINDOW so_far AS (PARTITION BY year(snapshot_date) ORDER BY snapshot_date)
