WITH cents AS (
    SELECT refined.*,
           coalesce(if(typed.overdue_amt IS NULL, NULL,
                       TRY_CAST(raw.overdue_amt AS DECIMAL(17, 2))) * 100::HUGEINT, 0)::BIGINT
               AS owed,
           coalesce(if(typed.due_amt IS NULL, NULL,
                       TRY_CAST(raw.due_amt AS DECIMAL(17, 2))) * 100::HUGEINT, 0)::BIGINT
               AS due
    FROM ledger WHERE day IN (FROM months)
), counted AS (
    SELECT *, coalesce(TRY_CAST(
               owed // nullif(due, 0) + (owed % nullif(due, 0) <> 0 AND sign(owed) = sign(due))::INT
               AS INT), 0) AS exact_missed
    FROM cents
)
SELECT loan_id, snapshot_date, installments_missed, dpd, exact_missed,
       CASE WHEN owed <= 0 THEN 0
            WHEN exact_missed > 0
            THEN snapshot_date - (snapshot_date - to_months(exact_missed))::DATE
       END::INT AS exact_dpd
FROM counted WHERE exact_missed <> installments_missed
