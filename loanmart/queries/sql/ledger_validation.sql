WITH checked AS (
    SELECT raw.*, concat_ws(',',
        CASE WHEN typed.loan_id IS NULL
             THEN 'loan_id:' || if(raw.loan_id IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN typed.Customer_ID IS NULL
             THEN 'Customer_ID:' || if(raw.Customer_ID IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN typed.loan_start_date IS NULL
             THEN 'loan_start_date:' || if(raw.loan_start_date IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN typed.tenure IS NULL
             THEN 'tenure:' || if(raw.tenure IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN typed.installment_num IS NULL
             THEN 'installment_num:' || if(raw.installment_num IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN isnan(typed.loan_amt) IS NOT false
             THEN 'loan_amt:' || if(raw.loan_amt IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN isnan(typed.due_amt) IS NOT false
             THEN 'due_amt:' || if(raw.due_amt IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN isnan(typed.paid_amt) IS NOT false
             THEN 'paid_amt:' || if(raw.paid_amt IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN isnan(typed.overdue_amt) IS NOT false
             THEN 'overdue_amt:' || if(raw.overdue_amt IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN isnan(typed.balance) IS NOT false
             THEN 'balance:' || if(raw.balance IS NULL, 'missing', 'unreadable')
        END,
        CASE WHEN typed.snapshot_date IS NULL
             THEN 'snapshot_date:' || if(raw.snapshot_date IS NULL, 'missing', 'unreadable')
        END) AS faults
    FROM ledger
)
SELECT * FROM checked WHERE faults <> ''
