SELECT refined.* EXCLUDE (mob, installments_missed, first_missed_date, dpd) FROM ledger
