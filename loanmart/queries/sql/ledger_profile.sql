WITH cells(column_name, text, no_value) AS (
    SELECT 'loan_id', raw.loan_id, typed.loan_id IS NULL FROM ledger
    UNION ALL
    SELECT 'Customer_ID', raw.Customer_ID, typed.Customer_ID IS NULL FROM ledger
    UNION ALL
    SELECT 'loan_start_date', raw.loan_start_date, typed.loan_start_date IS NULL FROM ledger
    UNION ALL
    SELECT 'tenure', raw.tenure, typed.tenure IS NULL FROM ledger
    UNION ALL
    SELECT 'installment_num', raw.installment_num, typed.installment_num IS NULL FROM ledger
    UNION ALL
    SELECT 'loan_amt', raw.loan_amt, isnan(typed.loan_amt) IS NOT false FROM ledger
    UNION ALL
    SELECT 'due_amt', raw.due_amt, isnan(typed.due_amt) IS NOT false FROM ledger
    UNION ALL
    SELECT 'paid_amt', raw.paid_amt, isnan(typed.paid_amt) IS NOT false FROM ledger
    UNION ALL
    SELECT 'overdue_amt', raw.overdue_amt, isnan(typed.overdue_amt) IS NOT false FROM ledger
    UNION ALL
    SELECT 'balance', raw.balance, isnan(typed.balance) IS NOT false FROM ledger
    UNION ALL
    SELECT 'snapshot_date', raw.snapshot_date, typed.snapshot_date IS NULL FROM ledger
)
SELECT column_name, count(no_value) AS row_count, count(no_value) - count(text) AS missing_count,
       count(text) FILTER (no_value) AS unreadable_count, count(DISTINCT text) AS distinct_count,
       max(length(text))::INT AS max_length
FROM unnest(['loan_id', 'Customer_ID', 'loan_start_date', 'tenure', 'installment_num', 'loan_amt',
             'due_amt', 'paid_amt', 'overdue_amt', 'balance', 'snapshot_date']) AS t(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
