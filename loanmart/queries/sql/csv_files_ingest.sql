SELECT file_id,
       fields[list_position(names, 'loan_id')] AS loan_id,
       fields[list_position(names, 'customer_id')] AS Customer_ID,
       fields[list_position(names, 'loan_start_date')] AS loan_start_date,
       fields[list_position(names, 'tenure')] AS tenure,
       fields[list_position(names, 'installment_num')] AS installment_num,
       fields[list_position(names, 'loan_amt')] AS loan_amt,
       fields[list_position(names, 'due_amt')] AS due_amt,
       fields[list_position(names, 'paid_amt')] AS paid_amt,
       fields[list_position(names, 'overdue_amt')] AS overdue_amt,
       fields[list_position(names, 'balance')] AS balance,
       fields[list_position(names, 'snapshot_date')] AS snapshot_date
FROM csv_rows JOIN csv_files USING (file_id)
WHERE NOT is_header AND len(missing || repeated) = 0
