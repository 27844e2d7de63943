WITH totals AS (
    SELECT loan_id, snapshot_date, dpd,
           sum(round(due_amt::DOUBLE * 100)::BIGINT) OVER history AS due,
           sum(round(paid_amt::DOUBLE * 100)::BIGINT) OVER history AS paid
    FROM panel WINDOW history AS (PARTITION BY loan_id ORDER BY snapshot_date)
)
SELECT t.loan_id, t.snapshot_date, t.dpd, min(bill.snapshot_date) AS oldest_unpaid_date,
       coalesce(t.snapshot_date - (oldest_unpaid_date - INTERVAL 1 MONTH)::DATE, 0)::INT
           AS history_dpd
FROM totals t
LEFT JOIN totals bill
  ON bill.loan_id = t.loan_id AND bill.snapshot_date <= t.snapshot_date AND bill.due > t.paid
GROUP BY t.loan_id, t.snapshot_date, t.dpd
