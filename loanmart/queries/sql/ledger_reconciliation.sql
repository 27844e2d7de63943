WITH cents AS (
    SELECT loan_id, snapshot_date, installment_num::BIGINT AS installment_num,
           round(COLUMNS('^.*_amt$|^balance$')::DOUBLE * 100)::BIGINT AS "\0"
    FROM panel
)
SELECT b.loan_id, b.snapshot_date,
       b.overdue_amt - a.overdue_amt - b.due_amt + b.paid_amt AS arrears_gap_cents,
       b.balance - a.balance + b.paid_amt AS balance_gap_cents,
       b.installment_num - a.installment_num AS installment_step
FROM cents a
JOIN cents b ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
WHERE arrears_gap_cents <> 0 OR balance_gap_cents <> 0 OR installment_step <> 1
