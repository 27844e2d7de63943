SELECT DISTINCT a.loan_id,
       a.snapshot_date AS label_date, coalesce(a.dpd >= 30, false)::INT AS label,
       b.snapshot_date AS outcome_date, coalesce(b.dpd >= 30, false)::INT AS outcome
FROM daily_silver a
JOIN daily_silver b ON a.loan_id = b.loan_id AND a.snapshot_date < b.snapshot_date
WHERE a.mob = 6 AND b.installment_num = 10
