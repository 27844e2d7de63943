SELECT loan_id, max(installment_num) AS last_installment,
       CASE WHEN bool_or(installment_num = 6) THEN 'not_landed'
            WHEN last_installment > 6 THEN 'row_missing'
            WHEN max(tenure) < 6 THEN 'short_tenure'
            ELSE 'not_reached' END AS reason
FROM (SELECT typed.* FROM ledger) ANTI JOIN gold USING (loan_id)
WHERE loan_id IS NOT NULL
GROUP BY loan_id
