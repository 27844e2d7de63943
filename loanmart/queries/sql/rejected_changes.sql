SELECT change_id, change_kind, loan_id, snapshot_date,
       CASE WHEN coalesce(change_kind, '') NOT IN ('insert', 'update', 'delete') THEN 'unknown_kind'
            WHEN coalesce(loan_id, '') = '' THEN 'no_loan_id'
            ELSE 'no_day' END AS reason
FROM (SELECT DISTINCT * FROM ledger_changes) ANTI JOIN valid_changes USING (change_id)
